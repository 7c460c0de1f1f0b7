-- Per market type, bets settled since 2024-01-01: units, stakes, GGR, hold and win rate.
WITH u AS (
  SELECT m.market_type, b.stake, b.actual_payout, b.status
  FROM bets b JOIN bet_selections l ON l.bet_id = b.bet_id
  JOIN selections s ON s.selection_id = l.selection_id JOIN markets m ON m.market_id = s.market_id
  WHERE b.status IN ('won', 'lost') AND b.settled_ts >= TIMESTAMP '2024-01-01 00:00:00'),
a AS (SELECT market_type, count(*) AS settled_bets, CAST(sum(stake) AS DECIMAL(22,2)) AS total_staked,
             CAST(sum(stake) - coalesce(sum(actual_payout), 0) AS DECIMAL(23,2)) AS ggr,
             count(*) FILTER (WHERE status = 'won') AS w FROM u GROUP BY 1),
c AS (SELECT *, CAST(ggr * 100 AS HUGEINT) AS g, CAST(total_staked * 100 AS HUGEINT) AS st FROM a)
SELECT market_type, settled_bets, total_staked, ggr,
       CASE WHEN st = 0 THEN NULL ELSE sign(g) * sign(st) * CAST((2 * abs(g) * 10000 + abs(st)) // (2 * abs(st)) AS DOUBLE) / 100.0 END AS actual_hold_pct,
       CAST((2 * w * 1000 + settled_bets) // (2 * settled_bets) AS DOUBLE) / 10.0 AS win_rate_pct
FROM c ORDER BY total_staked DESC, market_type
