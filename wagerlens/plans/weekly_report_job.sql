-- Rows of the four weekly reports for run date 2024-07-01.
WITH d AS (SELECT DISTINCT user_id, CAST(placed_ts AS DATE) AS d FROM bets WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort_date FROM d WHERE d BETWEEN DATE '2024-05-02' AND DATE '2024-07-01' GROUP BY 1),
g AS (SELECT DISTINCT strftime(b.settled_ts, '%Y-%m') AS m FROM bets b WHERE b.status IN ('won', 'lost')
        AND CAST(b.settled_ts AS DATE) BETWEEN DATE '2024-04-02' AND DATE '2024-07-01'
        AND EXISTS (SELECT 1 FROM players p WHERE p.user_id = b.user_id)),
a AS (SELECT DISTINCT strftime(placed_ts, '%Y-%m') AS m FROM bets WHERE user_id IS NOT NULL
        AND CAST(placed_ts AS DATE) BETWEEN DATE '2024-04-02' AND DATE '2024-07-01'),
b AS (SELECT user_id, max(CAST(placed_ts AS DATE)) AS l, count(*) AS f, sum(stake) AS m FROM bets GROUP BY 1),
s AS (SELECT ntile(5) OVER (ORDER BY l DESC NULLS LAST, user_id ASC NULLS LAST) AS r,
             ntile(5) OVER (ORDER BY f DESC NULLS LAST, user_id ASC NULLS LAST) AS f,
             ntile(5) OVER (ORDER BY m DESC NULLS LAST, user_id ASC NULLS LAST) AS m FROM b),
seg AS (SELECT DISTINCT CASE WHEN r + f + m >= 13 THEN 'Champions' WHEN r + f + m >= 10 THEN 'Loyal'
                  WHEN r >= 4 AND f >= 3 THEN 'Potential' WHEN r >= 4 THEN 'New'
                  WHEN r <= 2 AND f >= 4 THEN 'At Risk' WHEN r <= 2 AND f <= 2 THEN 'Churned'
                  ELSE 'Occasional' END AS segment FROM s)
SELECT 'weekly_ggr' AS report, CAST(1 AS BIGINT) AS row_count, DATE '2024-07-01' AS run_date UNION ALL
SELECT 'weekly_retention', least(10, (SELECT count(DISTINCT cohort_date) FROM c)), DATE '2024-07-01' UNION ALL
SELECT 'weekly_arpu', (SELECT count(*) FROM g JOIN a USING (m)), DATE '2024-07-01' UNION ALL
SELECT 'weekly_rfm_segments', (SELECT count(*) FROM seg), DATE '2024-07-01'
