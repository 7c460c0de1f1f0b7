-- Withdrawals of deposited money that was never staked.
WITH cur AS (
  SELECT * FROM bets
  QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY status = 'pending', settled_ts DESC NULLS LAST, status) = 1),
p AS (SELECT DISTINCT * FROM payments WHERE status = 'completed' AND type IN ('deposit', 'withdrawal')),
m AS (
  SELECT user_id, currency, coalesce(completed_ts, created_ts) AS ts, CASE type WHEN 'deposit' THEN 0 ELSE 2 END AS kind,
         transaction_id AS source_id, amount FROM p
  UNION ALL SELECT user_id, currency, placed_ts, 1, bet_id, stake FROM cur WHERE status <> 'void'),
s AS (
  SELECT *, sum(CASE kind WHEN 0 THEN amount ELSE -amount END) OVER (PARTITION BY user_id, currency ORDER BY ts, kind, source_id
                                                                    ROWS UNBOUNDED PRECEDING) AS total
  FROM m WHERE user_id IS NOT NULL AND amount > 0),
u AS (
  SELECT *, total + amount - least(0, coalesce(min(total) OVER (PARTITION BY user_id, currency ORDER BY ts, kind, source_id
                                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS unplayed
  FROM s)
SELECT source_id AS transaction_id, user_id, currency, ts AS withdrawn_ts, amount, least(amount, unplayed) AS unplayed_amount
FROM u WHERE kind = 2 AND unplayed > 0
