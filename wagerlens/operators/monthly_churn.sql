-- Monthly churn: players active last month but not this one, every month of the span.
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', placed_ts)::DATE AS m FROM bets WHERE user_id IS NOT NULL),
span AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM m),
a AS (SELECT s.m,
        (SELECT count(*) FROM m WHERE m.m = s.m) AS active_players,
        (SELECT count(*) FROM m WHERE m.m = (s.m - INTERVAL 1 MONTH)::DATE) AS prev_month_active,
        (SELECT count(*) FROM m p WHERE p.m = (s.m - INTERVAL 1 MONTH)::DATE
           AND NOT EXISTS (SELECT 1 FROM m q WHERE q.user_id = p.user_id AND q.m = s.m)) AS churned_players
      FROM span s)
SELECT strftime(m, '%Y-%m') AS yr_month, active_players, prev_month_active, churned_players,
       CASE WHEN prev_month_active = 0 THEN NULL
            ELSE CAST((2 * churned_players * 1000 + prev_month_active) // (2 * prev_month_active) AS DOUBLE) / 10.0 END
         AS churn_rate_pct
FROM a ORDER BY 1 DESC
