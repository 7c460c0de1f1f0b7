-- Per sport, bets settled since 2024-06-01 00:00, counted per leg.
WITH u AS (
  SELECT sp.name AS sport, e.event_id, b.stake, b.actual_payout
  FROM bets b JOIN bet_selections l ON l.bet_id = b.bet_id
  JOIN selections s ON s.selection_id = l.selection_id JOIN markets m ON m.market_id = s.market_id
  JOIN sport_events e ON e.event_id = m.event_id JOIN competitions c ON c.competition_id = e.competition_id
  JOIN sports sp ON sp.sport_id = c.sport_id
  WHERE b.status IN ('won', 'lost') AND b.settled_ts >= TIMESTAMP '2024-06-01 00:00:00'),
a AS (SELECT sport, count(DISTINCT event_id) AS events, count(*) AS bets,
             CAST(sum(stake) AS DECIMAL(22,2)) AS total_staked,
             CAST(sum(stake) - coalesce(sum(actual_payout), 0) AS DECIMAL(23,2)) AS ggr FROM u GROUP BY 1),
c AS (SELECT *, CAST(ggr * 100 AS HUGEINT) AS g, CAST(total_staked * 100 AS HUGEINT) AS st FROM a)
SELECT sport, events, bets, total_staked, ggr,
       CASE WHEN st = 0 THEN NULL ELSE sign(g) * sign(st) * CAST((2 * abs(g) * 10000 + abs(st)) // (2 * abs(st)) AS DOUBLE) / 100.0 END AS hold_pct,
       sign(st) * CAST((2 * abs(st) * 100 + bets * 100) // (2 * bets * 100) AS DOUBLE) / 100.0 AS avg_stake
FROM c ORDER BY ggr DESC, sport
