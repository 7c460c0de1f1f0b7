-- Lifetime value of every player as of 2024-07-01 00:00, settled bets only.
WITH s AS (
  SELECT user_id, count(*) AS total_bets, CAST(sum(stake) AS DECIMAL(22,2)) AS total_staked,
         CAST(sum(stake) - coalesce(sum(actual_payout), 0) AS DECIMAL(23,2)) AS lifetime_ggr
  FROM bets WHERE status IN ('won', 'lost') GROUP BY 1),
j AS (SELECT p.user_id, p.username, p.country_code, p.vip_tier, p.registration_ts,
             CAST(DATE '2024-07-01' - CAST(p.registration_ts AS DATE) AS BIGINT) AS days_active,
             coalesce(s.total_bets, 0) AS total_bets, s.total_staked, s.lifetime_ggr,
             CAST(s.lifetime_ggr * 100 AS HUGEINT) AS c
      FROM players p LEFT JOIN s ON s.user_id = p.user_id)
SELECT user_id, username, country_code, vip_tier, registration_ts, days_active, total_bets, total_staked,
       lifetime_ggr,
       CASE WHEN days_active = 0 THEN NULL ELSE
         sign(c) * sign(days_active) * CAST((2 * abs(c) * 100 + abs(days_active) * 100) // (2 * abs(days_active) * 100) AS DOUBLE) / 100.0 END
         AS daily_ggr_rate
FROM j ORDER BY lifetime_ggr DESC NULLS LAST, user_id
