-- Players and mean spend per segment of the all-time RFM scores (short labels).
WITH b AS (SELECT user_id, max(CAST(placed_ts AS DATE)) AS last_bet_date, count(*) AS frequency,
                  sum(stake) AS monetary FROM bets GROUP BY 1),
s AS (SELECT *, ntile(5) OVER (ORDER BY last_bet_date DESC NULLS LAST, user_id ASC NULLS LAST) AS r,
             ntile(5) OVER (ORDER BY frequency DESC NULLS LAST, user_id ASC NULLS LAST) AS f,
             ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, user_id ASC NULLS LAST) AS m FROM b),
g AS (SELECT CASE WHEN r + f + m >= 13 THEN 'Champions' WHEN r + f + m >= 10 THEN 'Loyal'
                  WHEN r >= 4 AND f >= 3 THEN 'Potential' WHEN r >= 4 THEN 'New'
                  WHEN r <= 2 AND f >= 4 THEN 'At Risk' WHEN r <= 2 AND f <= 2 THEN 'Churned'
                  ELSE 'Occasional' END AS segment, monetary FROM s),
a AS (SELECT segment, count(*) AS players, CAST(sum(monetary) * 100 AS HUGEINT) AS sc FROM g GROUP BY 1)
SELECT segment, players, sign(sc) * CAST((2 * abs(sc) * 100 + players * 100) // (2 * players * 100) AS DOUBLE) / 100.0 AS avg_spend
FROM a ORDER BY avg_spend DESC, segment
