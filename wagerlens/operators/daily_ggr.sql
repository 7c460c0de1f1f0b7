-- Daily GGR per settlement date and currency, settled bets of known players, all dates.
WITH s AS (
  SELECT CAST(b.settled_ts AS DATE) AS settlement_date, b.currency, count(*) AS settled_bets,
         CAST(sum(b.stake) AS DECIMAL(22,2)) AS total_stakes,
         CAST(coalesce(sum(b.actual_payout), 0) AS DECIMAL(22,2)) AS total_payouts
  FROM bets b WHERE b.status IN ('won', 'lost')
    AND EXISTS (SELECT 1 FROM players p WHERE p.user_id = b.user_id)
  GROUP BY ALL),
c AS (SELECT *, CAST(total_stakes - total_payouts AS DECIMAL(23,2)) AS ggr,
             CAST((total_stakes - total_payouts) * 100 AS HUGEINT) AS g,
             CAST(total_stakes * 100 AS HUGEINT) AS st FROM s)
SELECT settlement_date, currency, settled_bets, total_stakes, total_payouts, ggr,
       CASE WHEN st = 0 THEN NULL ELSE
         sign(g) * sign(st) * CAST((2 * abs(g) * 10000 + abs(st)) // (2 * abs(st)) AS DOUBLE) / 100.0 END
         AS hold_pct
FROM c ORDER BY settlement_date NULLS LAST, currency NULLS LAST
