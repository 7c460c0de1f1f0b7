-- Total GGR and unweighted mean daily hold for settlement dates 2024-06-24..2024-07-01.
WITH s AS (
  SELECT CAST(b.settled_ts AS DATE) AS d, b.currency, sum(b.stake) AS st, sum(b.stake) - coalesce(sum(b.actual_payout), 0) AS ggr
  FROM bets b WHERE b.status IN ('won', 'lost')
    AND CAST(b.settled_ts AS DATE) BETWEEN DATE '2024-06-24' AND DATE '2024-07-01'
    AND EXISTS (SELECT 1 FROM players p WHERE p.user_id = b.user_id)
  GROUP BY ALL),
c AS (SELECT *, CAST(ggr * 100 AS HUGEINT) AS g, CAST(st * 100 AS HUGEINT) AS sc FROM s),
h AS (SELECT ggr, CASE WHEN sc = 0 THEN NULL ELSE
        sign(g) * sign(sc) * ((2 * abs(g) * 10000 + abs(sc)) // (2 * abs(sc))) END AS hold_cents FROM c),
a AS (SELECT coalesce(sum(ggr), 0) AS total, sum(hold_cents) AS hs, count(hold_cents) AS n FROM h)
SELECT DATE '2024-06-24' AS week_start, DATE '2024-07-01' AS week_end, CAST(total AS DECIMAL(22,2)) AS total_ggr,
       CASE WHEN n = 0 THEN NULL ELSE sign(hs) * CAST((2 * abs(hs) + n) // (2 * n) AS DOUBLE) / 100.0 END AS avg_hold_pct
FROM a
