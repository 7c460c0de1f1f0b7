-- Per odds bracket of decided legs: implied probability against the actual win rate.
WITH l AS (
  SELECT CASE WHEN l.odds_at_place < 1.5 THEN '< 1.50 (heavy fav)' WHEN l.odds_at_place < 2 THEN '1.50 – 1.99'
              WHEN l.odds_at_place < 3 THEN '2.00 – 2.99' WHEN l.odds_at_place < 5 THEN '3.00 – 4.99'
              WHEN l.odds_at_place < 10 THEN '5.00 – 9.99' ELSE '10.00+' END AS odds_bracket,
         l.odds_at_place AS odds, CAST(l.odds_at_place * 1000 AS HUGEINT) AS mo, s.result
  FROM bet_selections l JOIN selections s ON s.selection_id = l.selection_id WHERE s.result IS NOT NULL),
u AS (SELECT *, CASE WHEN mo = 0 THEN NULL ELSE sign(mo) * ((2000000000000 + abs(mo)) // (2 * abs(mo))) END AS iu FROM l),
a AS (SELECT odds_bracket, count(*) AS selections, sum(iu) AS s, count(iu) AS c,
             count(*) FILTER (WHERE result = 'win') AS w, avg(odds) AS mean_odds FROM u GROUP BY 1),
b AS (SELECT *, w * c * 1000000000 - s * selections AS dn, selections * c * 1000000000 AS dd FROM a)
SELECT odds_bracket, selections,
       CAST((2 * s * 1000 + c * 1000000000) // (2 * c * 1000000000) AS DOUBLE) / 10.0 AS implied_prob_pct,
       CAST((2 * w * 1000 + selections) // (2 * selections) AS DOUBLE) / 10.0 AS actual_win_pct,
       sign(dn) * CAST((2 * abs(dn) * 10000 + dd) // (2 * dd) AS DOUBLE) / 100.0 AS calibration_delta
FROM b ORDER BY mean_odds NULLS LAST, odds_bracket
