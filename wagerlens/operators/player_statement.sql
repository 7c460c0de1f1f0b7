-- Every movement of money of every player, with the running balance per currency.
WITH cur AS (
  SELECT * FROM bets
  QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY status = 'pending', settled_ts DESC NULLS LAST, status) = 1),
p AS (SELECT DISTINCT * FROM payments WHERE status = 'completed'),
m AS (
  SELECT user_id, currency, coalesce(completed_ts, created_ts) AS movement_ts, type AS kind, transaction_id AS source_id,
         CASE WHEN type = 'withdrawal' THEN -amount ELSE amount END AS amount
  FROM p WHERE type IN ('deposit', 'bonus', 'adjustment', 'withdrawal')
  UNION ALL SELECT user_id, currency, placed_ts, 'stake', bet_id, -stake FROM cur
  UNION ALL SELECT user_id, currency, coalesce(settled_ts, placed_ts), 'payout', bet_id, actual_payout
  FROM cur WHERE status IN ('won', 'lost', 'cashed_out')
  UNION ALL SELECT user_id, currency, coalesce(settled_ts, placed_ts), 'refund', bet_id, stake
  FROM cur WHERE status = 'void')
SELECT user_id, currency, movement_ts, kind, source_id, amount,
       sum(amount) OVER (PARTITION BY user_id, currency ORDER BY movement_ts RANGE UNBOUNDED PRECEDING) AS balance
FROM m WHERE user_id IS NOT NULL AND amount <> 0
