-- Daily GGR straight from bets, unknown players kept, settled in [2024-01-01, 2024-08-01).
WITH s AS (
  SELECT CAST(settled_ts AS DATE) AS settlement_date, currency, count(*) AS settled_bets,
         CAST(sum(stake) AS DECIMAL(22,2)) AS total_stakes,
         CAST(coalesce(sum(actual_payout), 0) AS DECIMAL(22,2)) AS total_payouts
  FROM bets WHERE status IN ('won', 'lost')
    AND settled_ts >= TIMESTAMP '2024-01-01 00:00:00' AND settled_ts < TIMESTAMP '2024-08-01 00:00:00'
  GROUP BY ALL),
c AS (SELECT *, CAST(total_stakes - total_payouts AS DECIMAL(23,2)) AS ggr,
             CAST((total_stakes - total_payouts) * 100 AS HUGEINT) AS g,
             CAST(total_stakes * 100 AS HUGEINT) AS st FROM s)
SELECT settlement_date, currency, settled_bets, total_stakes, total_payouts, ggr,
       CASE WHEN st = 0 THEN NULL ELSE
         sign(g) * sign(st) * CAST((2 * abs(g) * 10000 + abs(st)) // (2 * abs(st)) AS DOUBLE) / 100.0 END
         AS hold_pct
FROM c ORDER BY settlement_date DESC, currency NULLS LAST
