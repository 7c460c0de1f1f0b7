-- Stakes placed since 2024-06-01, in-play against pre-match per leg, with shares of all stakes placed.
WITH u AS (
  SELECT CASE WHEN e.status = 'live' THEN 'in_play' ELSE 'prematch' END AS bet_category, b.stake
  FROM bets b JOIN bet_selections l ON l.bet_id = b.bet_id
  JOIN selections s ON s.selection_id = l.selection_id JOIN markets m ON m.market_id = s.market_id
  JOIN sport_events e ON e.event_id = m.event_id
  WHERE b.placed_ts >= TIMESTAMP '2024-06-01 00:00:00'),
t AS (SELECT CAST(sum(stake) * 100 AS HUGEINT) AS tc FROM bets WHERE placed_ts >= TIMESTAMP '2024-06-01 00:00:00'),
a AS (SELECT bet_category, count(*) AS bets, CAST(sum(stake) AS DECIMAL(22,2)) AS total_staked,
             CAST(sum(stake) * 100 AS HUGEINT) AS sc FROM u GROUP BY 1)
SELECT bet_category, bets, total_staked,
       CASE WHEN tc = 0 THEN NULL ELSE sign(sc) * sign(tc) * CAST((2 * abs(sc) * 1000 + abs(tc)) // (2 * abs(tc)) AS DOUBLE) / 10.0 END
         AS pct_of_total_stakes
FROM a, t ORDER BY bet_category
