-- Breaches of the declared not-null, primary, unique, foreign-key and enum constraints.
WITH r AS (
SELECT 'not_null:sports.sport_id' AS "constraint", 'sports' AS table_name, count(*) FILTER (WHERE sport_id IS NULL) AS violations FROM sports
UNION ALL
SELECT 'not_null:sports.name' AS "constraint", 'sports' AS table_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM sports
UNION ALL
SELECT 'not_null:sports.slug' AS "constraint", 'sports' AS table_name, count(*) FILTER (WHERE slug IS NULL) AS violations FROM sports
UNION ALL
SELECT 'primary_key:sports.sport_id', 'sports', count(*) - count(DISTINCT sport_id) + count(*) FILTER (WHERE sport_id IS NULL) FROM sports
UNION ALL
SELECT 'unique:sports.name', 'sports', (SELECT count(*) FROM sports WHERE name IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT name FROM sports WHERE name IS NOT NULL))
UNION ALL
SELECT 'unique:sports.slug', 'sports', (SELECT count(*) FROM sports WHERE slug IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT slug FROM sports WHERE slug IS NOT NULL))
UNION ALL
SELECT 'not_null:competitions.competition_id' AS "constraint", 'competitions' AS table_name, count(*) FILTER (WHERE competition_id IS NULL) AS violations FROM competitions
UNION ALL
SELECT 'not_null:competitions.sport_id' AS "constraint", 'competitions' AS table_name, count(*) FILTER (WHERE sport_id IS NULL) AS violations FROM competitions
UNION ALL
SELECT 'not_null:competitions.name' AS "constraint", 'competitions' AS table_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM competitions
UNION ALL
SELECT 'primary_key:competitions.competition_id', 'competitions', count(*) - count(DISTINCT competition_id) + count(*) FILTER (WHERE competition_id IS NULL) FROM competitions
UNION ALL
SELECT 'foreign_key:competitions.sport_id', 'competitions', count(*) FROM competitions c WHERE c.sport_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sports p WHERE p.sport_id = c.sport_id)
UNION ALL
SELECT 'not_null:players.user_id' AS "constraint", 'players' AS table_name, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM players
UNION ALL
SELECT 'not_null:players.username' AS "constraint", 'players' AS table_name, count(*) FILTER (WHERE username IS NULL) AS violations FROM players
UNION ALL
SELECT 'not_null:players.email' AS "constraint", 'players' AS table_name, count(*) FILTER (WHERE email IS NULL) AS violations FROM players
UNION ALL
SELECT 'not_null:players.country_code' AS "constraint", 'players' AS table_name, count(*) FILTER (WHERE country_code IS NULL) AS violations FROM players
UNION ALL
SELECT 'not_null:players.currency' AS "constraint", 'players' AS table_name, count(*) FILTER (WHERE currency IS NULL) AS violations FROM players
UNION ALL
SELECT 'not_null:players.registration_ts' AS "constraint", 'players' AS table_name, count(*) FILTER (WHERE registration_ts IS NULL) AS violations FROM players
UNION ALL
SELECT 'not_null:players.status' AS "constraint", 'players' AS table_name, count(*) FILTER (WHERE status IS NULL) AS violations FROM players
UNION ALL
SELECT 'primary_key:players.user_id', 'players', count(*) - count(DISTINCT user_id) + count(*) FILTER (WHERE user_id IS NULL) FROM players
UNION ALL
SELECT 'enum:players.status', 'players', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'suspended', 'closed')) FROM players
UNION ALL
SELECT 'enum:players.vip_tier', 'players', count(*) FILTER (WHERE vip_tier IS NOT NULL AND vip_tier NOT IN ('bronze', 'silver', 'gold', 'platinum')) FROM players
UNION ALL
SELECT 'unique:players.username', 'players', (SELECT count(*) FROM players WHERE username IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT username FROM players WHERE username IS NOT NULL))
UNION ALL
SELECT 'unique:players.email', 'players', (SELECT count(*) FROM players WHERE email IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT email FROM players WHERE email IS NOT NULL))
UNION ALL
SELECT 'not_null:sport_events.event_id' AS "constraint", 'sport_events' AS table_name, count(*) FILTER (WHERE event_id IS NULL) AS violations FROM sport_events
UNION ALL
SELECT 'not_null:sport_events.competition_id' AS "constraint", 'sport_events' AS table_name, count(*) FILTER (WHERE competition_id IS NULL) AS violations FROM sport_events
UNION ALL
SELECT 'not_null:sport_events.home_team' AS "constraint", 'sport_events' AS table_name, count(*) FILTER (WHERE home_team IS NULL) AS violations FROM sport_events
UNION ALL
SELECT 'not_null:sport_events.away_team' AS "constraint", 'sport_events' AS table_name, count(*) FILTER (WHERE away_team IS NULL) AS violations FROM sport_events
UNION ALL
SELECT 'not_null:sport_events.scheduled_start' AS "constraint", 'sport_events' AS table_name, count(*) FILTER (WHERE scheduled_start IS NULL) AS violations FROM sport_events
UNION ALL
SELECT 'not_null:sport_events.status' AS "constraint", 'sport_events' AS table_name, count(*) FILTER (WHERE status IS NULL) AS violations FROM sport_events
UNION ALL
SELECT 'primary_key:sport_events.event_id', 'sport_events', count(*) - count(DISTINCT event_id) + count(*) FILTER (WHERE event_id IS NULL) FROM sport_events
UNION ALL
SELECT 'enum:sport_events.status', 'sport_events', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('prematch', 'live', 'suspended', 'settled', 'cancelled')) FROM sport_events
UNION ALL
SELECT 'foreign_key:sport_events.competition_id', 'sport_events', count(*) FROM sport_events c WHERE c.competition_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM competitions p WHERE p.competition_id = c.competition_id)
UNION ALL
SELECT 'not_null:markets.market_id' AS "constraint", 'markets' AS table_name, count(*) FILTER (WHERE market_id IS NULL) AS violations FROM markets
UNION ALL
SELECT 'not_null:markets.event_id' AS "constraint", 'markets' AS table_name, count(*) FILTER (WHERE event_id IS NULL) AS violations FROM markets
UNION ALL
SELECT 'not_null:markets.market_type' AS "constraint", 'markets' AS table_name, count(*) FILTER (WHERE market_type IS NULL) AS violations FROM markets
UNION ALL
SELECT 'not_null:markets.status' AS "constraint", 'markets' AS table_name, count(*) FILTER (WHERE status IS NULL) AS violations FROM markets
UNION ALL
SELECT 'primary_key:markets.market_id', 'markets', count(*) - count(DISTINCT market_id) + count(*) FILTER (WHERE market_id IS NULL) FROM markets
UNION ALL
SELECT 'enum:markets.status', 'markets', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('open', 'suspended', 'settled', 'cancelled')) FROM markets
UNION ALL
SELECT 'foreign_key:markets.event_id', 'markets', count(*) FROM markets c WHERE c.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sport_events p WHERE p.event_id = c.event_id)
UNION ALL
SELECT 'not_null:selections.selection_id' AS "constraint", 'selections' AS table_name, count(*) FILTER (WHERE selection_id IS NULL) AS violations FROM selections
UNION ALL
SELECT 'not_null:selections.market_id' AS "constraint", 'selections' AS table_name, count(*) FILTER (WHERE market_id IS NULL) AS violations FROM selections
UNION ALL
SELECT 'not_null:selections.name' AS "constraint", 'selections' AS table_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM selections
UNION ALL
SELECT 'primary_key:selections.selection_id', 'selections', count(*) - count(DISTINCT selection_id) + count(*) FILTER (WHERE selection_id IS NULL) FROM selections
UNION ALL
SELECT 'enum:selections.result', 'selections', count(*) FILTER (WHERE result IS NOT NULL AND result NOT IN ('win', 'lose', 'void')) FROM selections
UNION ALL
SELECT 'foreign_key:selections.market_id', 'selections', count(*) FROM selections c WHERE c.market_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM markets p WHERE p.market_id = c.market_id)
UNION ALL
SELECT 'not_null:bets.bet_id' AS "constraint", 'bets' AS table_name, count(*) FILTER (WHERE bet_id IS NULL) AS violations FROM bets
UNION ALL
SELECT 'not_null:bets.bet_type' AS "constraint", 'bets' AS table_name, count(*) FILTER (WHERE bet_type IS NULL) AS violations FROM bets
UNION ALL
SELECT 'not_null:bets.stake' AS "constraint", 'bets' AS table_name, count(*) FILTER (WHERE stake IS NULL) AS violations FROM bets
UNION ALL
SELECT 'not_null:bets.potential_payout' AS "constraint", 'bets' AS table_name, count(*) FILTER (WHERE potential_payout IS NULL) AS violations FROM bets
UNION ALL
SELECT 'not_null:bets.status' AS "constraint", 'bets' AS table_name, count(*) FILTER (WHERE status IS NULL) AS violations FROM bets
UNION ALL
SELECT 'not_null:bets.placed_ts' AS "constraint", 'bets' AS table_name, count(*) FILTER (WHERE placed_ts IS NULL) AS violations FROM bets
UNION ALL
SELECT 'not_null:bets.currency' AS "constraint", 'bets' AS table_name, count(*) FILTER (WHERE currency IS NULL) AS violations FROM bets
UNION ALL
SELECT 'primary_key:bets.bet_id', 'bets', count(*) - count(DISTINCT bet_id) + count(*) FILTER (WHERE bet_id IS NULL) FROM bets
UNION ALL
SELECT 'enum:bets.bet_type', 'bets', count(*) FILTER (WHERE bet_type IS NOT NULL AND bet_type NOT IN ('single', 'accumulator', 'system')) FROM bets
UNION ALL
SELECT 'enum:bets.status', 'bets', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending', 'won', 'lost', 'void', 'cashed_out')) FROM bets
UNION ALL
SELECT 'foreign_key:bets.user_id', 'bets', count(*) FROM bets c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM players p WHERE p.user_id = c.user_id)
UNION ALL
SELECT 'not_null:bet_selections.id' AS "constraint", 'bet_selections' AS table_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM bet_selections
UNION ALL
SELECT 'not_null:bet_selections.bet_id' AS "constraint", 'bet_selections' AS table_name, count(*) FILTER (WHERE bet_id IS NULL) AS violations FROM bet_selections
UNION ALL
SELECT 'not_null:bet_selections.selection_id' AS "constraint", 'bet_selections' AS table_name, count(*) FILTER (WHERE selection_id IS NULL) AS violations FROM bet_selections
UNION ALL
SELECT 'primary_key:bet_selections.id', 'bet_selections', count(*) - count(DISTINCT id) + count(*) FILTER (WHERE id IS NULL) FROM bet_selections
UNION ALL
SELECT 'unique:bet_selections.bet_id,selection_id', 'bet_selections', (SELECT count(*) FROM bet_selections WHERE bet_id IS NOT NULL AND selection_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT bet_id, selection_id FROM bet_selections WHERE bet_id IS NOT NULL AND selection_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key:bet_selections.bet_id', 'bet_selections', count(*) FROM bet_selections c WHERE c.bet_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bets p WHERE p.bet_id = c.bet_id)
UNION ALL
SELECT 'foreign_key:bet_selections.selection_id', 'bet_selections', count(*) FROM bet_selections c WHERE c.selection_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM selections p WHERE p.selection_id = c.selection_id)
UNION ALL
SELECT 'not_null:payments.transaction_id' AS "constraint", 'payments' AS table_name, count(*) FILTER (WHERE transaction_id IS NULL) AS violations FROM payments
UNION ALL
SELECT 'not_null:payments.user_id' AS "constraint", 'payments' AS table_name, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM payments
UNION ALL
SELECT 'not_null:payments.type' AS "constraint", 'payments' AS table_name, count(*) FILTER (WHERE type IS NULL) AS violations FROM payments
UNION ALL
SELECT 'not_null:payments.currency' AS "constraint", 'payments' AS table_name, count(*) FILTER (WHERE currency IS NULL) AS violations FROM payments
UNION ALL
SELECT 'not_null:payments.status' AS "constraint", 'payments' AS table_name, count(*) FILTER (WHERE status IS NULL) AS violations FROM payments
UNION ALL
SELECT 'not_null:payments.created_ts' AS "constraint", 'payments' AS table_name, count(*) FILTER (WHERE created_ts IS NULL) AS violations FROM payments
UNION ALL
SELECT 'primary_key:payments.transaction_id', 'payments', count(*) - count(DISTINCT transaction_id) + count(*) FILTER (WHERE transaction_id IS NULL) FROM payments
UNION ALL
SELECT 'enum:payments.type', 'payments', count(*) FILTER (WHERE type IS NOT NULL AND type NOT IN ('deposit', 'withdrawal', 'bonus', 'adjustment')) FROM payments
UNION ALL
SELECT 'enum:payments.status', 'payments', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'failed', 'pending', 'reversed')) FROM payments
UNION ALL
SELECT 'foreign_key:payments.user_id', 'payments', count(*) FROM payments c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM players p WHERE p.user_id = c.user_id)
UNION ALL
SELECT 'not_null:experiments.experiment_id' AS "constraint", 'experiments' AS table_name, count(*) FILTER (WHERE experiment_id IS NULL) AS violations FROM experiments
UNION ALL
SELECT 'not_null:experiments.name' AS "constraint", 'experiments' AS table_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM experiments
UNION ALL
SELECT 'not_null:experiments.metric' AS "constraint", 'experiments' AS table_name, count(*) FILTER (WHERE metric IS NULL) AS violations FROM experiments
UNION ALL
SELECT 'not_null:experiments.status' AS "constraint", 'experiments' AS table_name, count(*) FILTER (WHERE status IS NULL) AS violations FROM experiments
UNION ALL
SELECT 'primary_key:experiments.experiment_id', 'experiments', count(*) - count(DISTINCT experiment_id) + count(*) FILTER (WHERE experiment_id IS NULL) FROM experiments
UNION ALL
SELECT 'enum:experiments.status', 'experiments', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('draft', 'running', 'paused', 'completed')) FROM experiments
UNION ALL
SELECT 'unique:experiments.name', 'experiments', (SELECT count(*) FROM experiments WHERE name IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT name FROM experiments WHERE name IS NOT NULL))
UNION ALL
SELECT 'not_null:experiment_assignments.id' AS "constraint", 'experiment_assignments' AS table_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM experiment_assignments
UNION ALL
SELECT 'not_null:experiment_assignments.experiment_id' AS "constraint", 'experiment_assignments' AS table_name, count(*) FILTER (WHERE experiment_id IS NULL) AS violations FROM experiment_assignments
UNION ALL
SELECT 'not_null:experiment_assignments.user_id' AS "constraint", 'experiment_assignments' AS table_name, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM experiment_assignments
UNION ALL
SELECT 'not_null:experiment_assignments.variant' AS "constraint", 'experiment_assignments' AS table_name, count(*) FILTER (WHERE variant IS NULL) AS violations FROM experiment_assignments
UNION ALL
SELECT 'not_null:experiment_assignments.assigned_ts' AS "constraint", 'experiment_assignments' AS table_name, count(*) FILTER (WHERE assigned_ts IS NULL) AS violations FROM experiment_assignments
UNION ALL
SELECT 'primary_key:experiment_assignments.id', 'experiment_assignments', count(*) - count(DISTINCT id) + count(*) FILTER (WHERE id IS NULL) FROM experiment_assignments
UNION ALL
SELECT 'enum:experiment_assignments.variant', 'experiment_assignments', count(*) FILTER (WHERE variant IS NOT NULL AND variant NOT IN ('control', 'treatment')) FROM experiment_assignments
UNION ALL
SELECT 'unique:experiment_assignments.experiment_id,user_id', 'experiment_assignments', (SELECT count(*) FROM experiment_assignments WHERE experiment_id IS NOT NULL AND user_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT experiment_id, user_id FROM experiment_assignments WHERE experiment_id IS NOT NULL AND user_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key:experiment_assignments.experiment_id', 'experiment_assignments', count(*) FROM experiment_assignments c WHERE c.experiment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM experiments p WHERE p.experiment_id = c.experiment_id)
UNION ALL
SELECT 'foreign_key:experiment_assignments.user_id', 'experiment_assignments', count(*) FROM experiment_assignments c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM players p WHERE p.user_id = c.user_id))
SELECT "constraint", table_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
