-- sport_performance with each bet's money split evenly over its legs (exact in units of 1/720720).
WITH u AS (
  SELECT sp.name AS sport, e.event_id, b.stake, b.actual_payout,
         count(*) OVER (PARTITION BY b.bet_id, b.status) AS k
  FROM bets b JOIN bet_selections l ON l.bet_id = b.bet_id
  JOIN selections s ON s.selection_id = l.selection_id JOIN markets m ON m.market_id = s.market_id
  JOIN sport_events e ON e.event_id = m.event_id JOIN competitions c ON c.competition_id = e.competition_id
  JOIN sports sp ON sp.sport_id = c.sport_id
  WHERE b.status IN ('won', 'lost') AND b.settled_ts >= TIMESTAMP '2024-06-01 00:00:00'),
a AS (SELECT sport, count(DISTINCT event_id) AS events,
             sum(CAST(720720 AS HUGEINT) // k) AS bu,
             sum(CAST(stake * 100 AS HUGEINT) * (720720 // k)) AS su,
             sum(CAST((stake - coalesce(actual_payout, 0)) * 100 AS HUGEINT) * (720720 // k)) AS gu
      FROM u GROUP BY 1)
SELECT sport, events,
       CAST((2 * bu * 100 + 720720) // (2 * 720720) AS DOUBLE) / 100.0 AS bets,
       sign(su) * CAST((2 * abs(su) * 100 + 72072000) // (2 * 72072000) AS DOUBLE) / 100.0 AS total_staked,
       sign(gu) * CAST((2 * abs(gu) * 100 + 72072000) // (2 * 72072000) AS DOUBLE) / 100.0 AS ggr,
       CASE WHEN su = 0 THEN NULL ELSE sign(gu) * sign(su) * CAST((2 * abs(gu) * 10000 + abs(su)) // (2 * abs(su)) AS DOUBLE) / 100.0 END AS hold_pct,
       CASE WHEN bu = 0 THEN NULL ELSE sign(su) * CAST((2 * abs(su) * 100 + bu * 100) // (2 * bu * 100) AS DOUBLE) / 100.0 END AS avg_stake
FROM a ORDER BY ggr DESC, sport
