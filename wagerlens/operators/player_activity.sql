-- Bets placed and staked per player and placement date, all bets.
SELECT user_id, CAST(placed_ts AS DATE) AS activity_date, count(*) AS bets_placed,
       CAST(sum(stake) AS DECIMAL(22,2)) AS total_staked
FROM bets GROUP BY ALL
