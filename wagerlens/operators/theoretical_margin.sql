-- Per market type: markets, selections, mean implied probability and the theoretical margin.
WITH j AS (SELECT m.market_type, m.market_id, CAST(s.odds * 1000 AS HUGEINT) AS mo
           FROM markets m JOIN selections s ON s.market_id = m.market_id),
u AS (SELECT *, CASE WHEN mo = 0 THEN NULL ELSE sign(mo) * ((2000000000000 + abs(mo)) // (2 * abs(mo))) END AS iu FROM j),
a AS (SELECT market_type, count(DISTINCT market_id) AS markets_offered, count(*) AS selections,
             sum(iu) AS s, count(iu) AS c FROM u GROUP BY 1),
b AS (SELECT *, s * selections - c * 1000000000 AS mn, c * selections * 1000000000 AS md FROM a)
SELECT market_type, markets_offered, selections,
       CAST((2 * s * 10000 + c * 1000000000) // (2 * c * 1000000000) AS DOUBLE) / 100.0 AS avg_implied_prob_pct,
       sign(mn) * CAST((2 * abs(mn) * 10000 + md) // (2 * md) AS DOUBLE) / 100.0 AS theoretical_margin_pct
FROM b ORDER BY theoretical_margin_pct DESC NULLS LAST, market_type
