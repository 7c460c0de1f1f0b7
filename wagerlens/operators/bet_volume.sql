-- Units, bettors and stake statistics per placement date, sport and bet type over [2024-01-01, 2024-07-01).
WITH u AS (
  SELECT CAST(b.placed_ts AS DATE) AS bet_date, sp.name AS sport, b.bet_type, b.user_id, b.stake
  FROM bets b JOIN bet_selections l ON l.bet_id = b.bet_id
  JOIN selections s ON s.selection_id = l.selection_id JOIN markets m ON m.market_id = s.market_id
  JOIN sport_events e ON e.event_id = m.event_id JOIN competitions c ON c.competition_id = e.competition_id
  JOIN sports sp ON sp.sport_id = c.sport_id
  WHERE b.placed_ts >= TIMESTAMP '2024-01-01' AND b.placed_ts < TIMESTAMP '2024-07-01'),
a AS (SELECT bet_date, sport, bet_type, count(*) AS bet_count, count(DISTINCT user_id) AS unique_bettors,
             CAST(sum(stake) AS DECIMAL(22,2)) AS total_stakes, max(stake) AS max_stake FROM u GROUP BY 1, 2, 3),
c AS (SELECT *, CAST(total_stakes * 100 AS HUGEINT) AS st FROM a)
SELECT bet_date, sport, bet_type, bet_count, unique_bettors, total_stakes,
       sign(st) * CAST((2 * abs(st) * 100 + bet_count * 100) // (2 * bet_count * 100) AS DOUBLE) / 100.0 AS avg_stake,
       max_stake
FROM c ORDER BY bet_date DESC, total_stakes DESC, sport, bet_type
