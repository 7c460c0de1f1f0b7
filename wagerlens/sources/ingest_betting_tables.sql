-- Rows loaded per betting table, repeated rows included.
SELECT 'sports' AS table_name, count(*) AS row_count FROM sports
UNION ALL
SELECT 'competitions' AS table_name, count(*) AS row_count FROM competitions
UNION ALL
SELECT 'players' AS table_name, count(*) AS row_count FROM players
UNION ALL
SELECT 'sport_events' AS table_name, count(*) AS row_count FROM sport_events
UNION ALL
SELECT 'markets' AS table_name, count(*) AS row_count FROM markets
UNION ALL
SELECT 'selections' AS table_name, count(*) AS row_count FROM selections
UNION ALL
SELECT 'bets' AS table_name, count(*) AS row_count FROM bets
UNION ALL
SELECT 'bet_selections' AS table_name, count(*) AS row_count FROM bet_selections
UNION ALL
SELECT 'payments' AS table_name, count(*) AS row_count FROM payments
UNION ALL
SELECT 'experiments' AS table_name, count(*) AS row_count FROM experiments
UNION ALL
SELECT 'experiment_assignments' AS table_name, count(*) AS row_count FROM experiment_assignments
