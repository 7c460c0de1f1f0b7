-- Final distinct bettors per placement date over every bet row.
SELECT CAST(placed_ts AS DATE) AS activity_date, count(DISTINCT user_id) AS dap FROM bets GROUP BY 1
