-- All-time RFM values per bettor with NTILE(5) scores, tile 1 the best, ties by user_id.
WITH b AS (SELECT user_id, max(CAST(placed_ts AS DATE)) AS last_bet_date, count(*) AS frequency,
                  CAST(sum(stake) AS DECIMAL(22,2)) AS monetary FROM bets GROUP BY 1)
SELECT user_id, last_bet_date, frequency, monetary,
       ntile(5) OVER (ORDER BY last_bet_date DESC NULLS LAST, user_id ASC NULLS LAST) AS r_score,
       ntile(5) OVER (ORDER BY frequency DESC NULLS LAST, user_id ASC NULLS LAST) AS f_score,
       ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, user_id ASC NULLS LAST) AS m_score
FROM b
