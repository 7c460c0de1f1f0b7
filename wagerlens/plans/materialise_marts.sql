-- Rows of the three marts: daily GGR (all dates), all-time RFM per bettor, funnel (all dates).
SELECT 'mart_daily_ggr' AS mart_name, count(*) AS row_count FROM (
  SELECT CAST(b.settled_ts AS DATE), b.currency FROM bets b WHERE b.status IN ('won', 'lost')
    AND EXISTS (SELECT 1 FROM players p WHERE p.user_id = b.user_id) GROUP BY ALL)
UNION ALL
SELECT 'mart_player_rfm', count(*) FROM (SELECT user_id FROM bets GROUP BY 1)
UNION ALL
SELECT 'mart_acquisition_funnel', count(*) FROM (SELECT CAST(registration_ts AS DATE) FROM players GROUP BY 1)
