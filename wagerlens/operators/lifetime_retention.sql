-- Cohorts by first bet ever, kept from 2024-01-01, returns exactly 1, 7, 30 days later.
WITH d AS (SELECT DISTINCT user_id, CAST(placed_ts AS DATE) AS d FROM bets WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(d) AS cohort_date FROM d GROUP BY 1),
r AS (SELECT c.cohort_date, count(*) AS n,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = c.user_id AND d.d = c.cohort_date + 1)) AS r1,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = c.user_id AND d.d = c.cohort_date + 7)) AS r7,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = c.user_id AND d.d = c.cohort_date + 30)) AS r30
      FROM c WHERE cohort_date >= DATE '2024-01-01' GROUP BY 1)
SELECT cohort_date, n AS day_0, r1 AS retained_day_1, r7 AS retained_day_7, r30 AS retained_day_30,
       CAST((2 * r1 * 1000 + n) // (2 * n) AS DOUBLE) / 10.0 AS day_1_retention_pct,
       CAST((2 * r7 * 1000 + n) // (2 * n) AS DOUBLE) / 10.0 AS day_7_retention_pct,
       CAST((2 * r30 * 1000 + n) // (2 * n) AS DOUBLE) / 10.0 AS day_30_retention_pct
FROM r ORDER BY 1
