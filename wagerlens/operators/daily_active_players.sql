-- Distinct bettors per placement date, 2024-01-01 to 2024-06-30 inclusive.
SELECT CAST(placed_ts AS DATE) AS activity_date, count(DISTINCT user_id) AS dap
FROM bets WHERE CAST(placed_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY 1 ORDER BY 1
