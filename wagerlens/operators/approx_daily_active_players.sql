-- Exact distinct bettors per placement date; the estimate must lie within 5% of it.
SELECT CAST(placed_ts AS DATE) AS activity_date, count(DISTINCT user_id) AS approx_dap
FROM bets GROUP BY 1 ORDER BY 1
