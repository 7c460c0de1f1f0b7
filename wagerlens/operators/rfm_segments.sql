-- Bettors since 2024-04-02 00:00 (90 days before 2024-07-01), scored and segmented.
WITH b AS (SELECT user_id, CAST(DATE '2024-07-01' - max(CAST(placed_ts AS DATE)) AS BIGINT) AS recency_days,
                  count(*) AS frequency, CAST(sum(stake) AS DECIMAL(22,2)) AS monetary
           FROM bets WHERE placed_ts >= TIMESTAMP '2024-04-02 00:00:00' GROUP BY 1),
s AS (SELECT *, ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, user_id ASC NULLS LAST) AS r_score,
             ntile(5) OVER (ORDER BY frequency DESC NULLS LAST, user_id ASC NULLS LAST) AS f_score,
             ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, user_id ASC NULLS LAST) AS m_score FROM b)
SELECT user_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       r_score + f_score + m_score AS rfm_total,
       CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
            WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Players'
            WHEN r_score >= 4 AND f_score >= 3 THEN 'Potential Loyalists'
            WHEN r_score >= 4 THEN 'New Players'
            WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Churned'
            ELSE 'Occasional' END AS segment
FROM s ORDER BY rfm_total DESC, user_id
