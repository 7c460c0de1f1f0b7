-- Three-row scorecard for 2024-05-31..2024-06-30: GGR, hold against 6%, average DAP.
WITH g AS (
  SELECT CAST(b.settled_ts AS DATE) AS d, b.currency, sum(b.stake) AS st,
         sum(b.stake) - coalesce(sum(b.actual_payout), 0) AS ggr
  FROM bets b WHERE b.status IN ('won', 'lost')
    AND CAST(b.settled_ts AS DATE) BETWEEN DATE '2024-05-31' AND DATE '2024-06-30'
    AND EXISTS (SELECT 1 FROM players p WHERE p.user_id = b.user_id)
  GROUP BY ALL),
t AS (SELECT count(*) AS n, sum(ggr) AS ggr, CAST(sum(ggr) * 100 AS HUGEINT) AS gc,
             CAST(sum(st) * 100 AS HUGEINT) AS sc FROM g),
dap AS (SELECT CAST(placed_ts AS DATE) AS d, count(DISTINCT user_id) AS n FROM bets
        WHERE CAST(placed_ts AS DATE) BETWEEN DATE '2024-05-31' AND DATE '2024-06-30' GROUP BY 1),
da AS (SELECT coalesce(CAST(round_even(CAST(sum(n) AS DECIMAL(38,6)) / count(*), 0) AS DOUBLE), 0.0) AS v FROM dap)
SELECT kpi, value, unit, target FROM (
  SELECT 0 AS o, 'GGR (30d)' AS kpi, CAST(ggr AS DOUBLE) AS value, 'currency' AS unit, CAST(NULL AS DOUBLE) AS target, n FROM t
  UNION ALL
  SELECT 1, 'Hold %', CASE WHEN sc = 0 OR sc IS NULL THEN 0.0 ELSE
      sign(gc) * sign(sc) * CAST((2 * abs(gc) * 10000 + abs(sc)) // (2 * abs(sc)) AS DOUBLE) / 100.0 END,
    'pct', 6.0, n FROM t
  UNION ALL
  SELECT 2, 'Avg DAP', (SELECT v FROM da), 'count', CAST(NULL AS DOUBLE), n FROM t)
WHERE n > 0 ORDER BY o
