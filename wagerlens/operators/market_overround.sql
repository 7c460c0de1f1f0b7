-- Overround per market type over markets whose selections all have positive odds.
WITH s AS (SELECT market_id, CAST(odds * 1000 AS HUGEINT) AS mo, odds FROM selections),
pm AS (SELECT market_id, count(*) AS n, count(*) FILTER (WHERE odds IS NULL OR odds <= 0) AS bad,
              sum(CASE WHEN mo = 0 THEN NULL ELSE sign(mo) * ((2000000000000 + abs(mo)) // (2 * abs(mo))) END) AS s
       FROM s GROUP BY 1),
a AS (SELECT m.market_type, count(*) AS markets, sum(pm.s) AS s FROM pm JOIN markets m USING (market_id)
      WHERE pm.n > 0 AND pm.bad = 0 GROUP BY 1),
b AS (SELECT *, s - markets * 1000000000 AS num, markets * 1000000000 AS den FROM a)
SELECT market_type, markets, sign(num) * CAST((2 * abs(num) * 10000 + den) // (2 * den) AS DOUBLE) / 100.0 AS overround_pct
FROM b ORDER BY market_type
