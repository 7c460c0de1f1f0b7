-- Distinct bettors per calendar month over [2024-01-01, 2024-07-01), newest first.
SELECT strftime(placed_ts, '%Y-%m') AS year_month, count(DISTINCT user_id) AS monthly_active_players
FROM bets WHERE placed_ts >= TIMESTAMP '2024-01-01' AND placed_ts < TIMESTAMP '2024-07-01'
GROUP BY 1 ORDER BY 1 DESC
