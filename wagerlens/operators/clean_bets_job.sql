-- One current row per bet with its delivered rows and the checks it fails.
WITH cur AS (
  SELECT * FROM bets
  QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY status = 'pending', settled_ts DESC NULLS LAST, status) = 1),
n AS (SELECT bet_id, count(*) AS delivered_rows FROM bets GROUP BY 1)
SELECT bet_id, user_id, bet_type, stake, potential_payout, actual_payout, status, placed_ts, settled_ts, currency,
       delivered_rows,
       list_filter([
         CASE WHEN user_id IS NULL THEN 'no_null_user_ids' END,
         CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM players WHERE user_id IS NOT NULL)
              THEN 'no_orphan_bets' END,
         CASE WHEN stake <= 0 THEN 'no_negative_stakes' END,
         CASE WHEN settled_ts > TIMESTAMP '2024-07-31' THEN 'no_future_settled_dates' END,
         CASE WHEN (status = 'won' AND coalesce(actual_payout, 0) <= 0) OR (status = 'lost' AND actual_payout > 0)
              THEN 'stake_vs_payout_consistency' END], lambda x: x IS NOT NULL) AS failed_checks
FROM cur JOIN n USING (bet_id)
