-- Exact distinct bettors per month; the estimate must lie within 5% of it.
SELECT strftime(placed_ts, '%Y-%m') AS year_month, count(DISTINCT user_id) AS approx_map
FROM bets GROUP BY 1 ORDER BY 1 DESC
