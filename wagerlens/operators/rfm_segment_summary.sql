-- Per segment of the 90 days before 2024-07-01: players, means, total spend and share of stakes.
WITH b AS (SELECT user_id, CAST(DATE '2024-07-01' - max(CAST(placed_ts AS DATE)) AS BIGINT) AS recency_days,
                  count(*) AS frequency, sum(stake) AS monetary
           FROM bets WHERE placed_ts >= TIMESTAMP '2024-04-02 00:00:00' GROUP BY 1),
s AS (SELECT *, ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, user_id ASC NULLS LAST) AS r,
             ntile(5) OVER (ORDER BY frequency DESC NULLS LAST, user_id ASC NULLS LAST) AS f,
             ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, user_id ASC NULLS LAST) AS m FROM b),
g AS (SELECT CASE WHEN r + f + m >= 13 THEN 'Champions' WHEN r + f + m >= 10 THEN 'Loyal Players'
                  WHEN r >= 4 AND f >= 3 THEN 'Potential Loyalists' WHEN r >= 4 THEN 'New Players'
                  WHEN r <= 2 AND f >= 4 THEN 'At Risk' WHEN r <= 2 AND f <= 2 THEN 'Churned'
                  ELSE 'Occasional' END AS segment, * FROM s),
a AS (SELECT segment, count(*) AS n, sum(recency_days) AS rec, sum(frequency) AS freq,
             CAST(sum(monetary) AS DECIMAL(22,2)) AS total_spend, CAST(sum(monetary) * 100 AS HUGEINT) AS sc FROM g GROUP BY 1),
t AS (SELECT *, sum(sc) OVER () AS tc FROM a)
SELECT segment, n AS player_count,
       sign(rec) * CAST((2 * abs(rec) * 10 + n) // (2 * n) AS DOUBLE) / 10.0 AS avg_recency_days,
       CAST((2 * freq * 10 + n) // (2 * n) AS DOUBLE) / 10.0 AS avg_bets,
       sign(sc) * CAST((2 * abs(sc) * 100 + n * 100) // (2 * n * 100) AS DOUBLE) / 100.0 AS avg_spend,
       total_spend,
       CASE WHEN tc = 0 THEN NULL ELSE sign(sc) * sign(tc) * CAST((2 * abs(sc) * 1000 + abs(tc)) // (2 * abs(tc)) AS DOUBLE) / 10.0 END AS pct_revenue
FROM t ORDER BY total_spend DESC, segment
