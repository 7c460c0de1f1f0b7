-- Monthly ARPU, 2024-01-01..2024-06-30 inclusive on settlement and placement dates.
WITH g AS (
  SELECT strftime(b.settled_ts, '%Y-%m') AS yr_month, sum(b.stake - coalesce(b.actual_payout, 0)) AS ggr
  FROM bets b WHERE b.status IN ('won', 'lost')
    AND CAST(b.settled_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    AND EXISTS (SELECT 1 FROM players p WHERE p.user_id = b.user_id)
  GROUP BY 1),
a AS (SELECT strftime(placed_ts, '%Y-%m') AS yr_month, count(DISTINCT user_id) AS active_players
      FROM bets WHERE user_id IS NOT NULL
        AND CAST(placed_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY 1),
j AS (SELECT a.yr_month, a.active_players, g.ggr, CAST(g.ggr * 100 AS HUGEINT) AS c FROM g JOIN a USING (yr_month))
SELECT yr_month, active_players, CAST(ggr AS DECIMAL(23,2)) AS total_ggr,
       sign(c) * CAST((2 * abs(c) * 100 + active_players * 100) // (2 * active_players * 100) AS DOUBLE) / 100.0 AS arpu
FROM j ORDER BY 1 DESC
