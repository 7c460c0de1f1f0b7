-- Distinct bettors per placement date over [2024-01-01, 2024-07-01), newest first.
SELECT CAST(placed_ts AS DATE) AS activity_date, count(DISTINCT user_id) AS daily_active_players
FROM bets WHERE placed_ts >= TIMESTAMP '2024-01-01' AND placed_ts < TIMESTAMP '2024-07-01'
GROUP BY 1 ORDER BY 1 DESC
