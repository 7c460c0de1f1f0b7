-- Monthly ARPU over all bets, unknown players included.
WITH g AS (
  SELECT strftime(settled_ts, '%Y-%m') AS yr_month, sum(stake) - coalesce(sum(actual_payout), 0) AS ggr
  FROM bets WHERE status IN ('won', 'lost') AND settled_ts IS NOT NULL GROUP BY 1),
a AS (SELECT strftime(placed_ts, '%Y-%m') AS yr_month, count(DISTINCT user_id) AS active_players
      FROM bets WHERE user_id IS NOT NULL GROUP BY 1),
j AS (SELECT a.yr_month, a.active_players, g.ggr, CAST(g.ggr * 100 AS HUGEINT) AS c FROM g JOIN a USING (yr_month))
SELECT yr_month, active_players, CAST(ggr AS DECIMAL(23,2)) AS total_ggr,
       sign(c) * CAST((2 * abs(c) * 100 + active_players * 100) // (2 * active_players * 100) AS DOUBLE) / 100.0 AS arpu
FROM j ORDER BY 1 DESC
