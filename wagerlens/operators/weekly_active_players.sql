-- Distinct bettors per ISO week over [2024-01-01, 2024-07-01), newest first.
SELECT CAST(isoyear(CAST(placed_ts AS DATE)) * 100 + week(CAST(placed_ts AS DATE)) AS BIGINT) AS iso_year_week,
       min(CAST(placed_ts AS DATE)) AS week_start, count(DISTINCT user_id) AS weekly_active_players
FROM bets WHERE placed_ts >= TIMESTAMP '2024-01-01' AND placed_ts < TIMESTAMP '2024-07-01'
GROUP BY 1 ORDER BY 1 DESC
