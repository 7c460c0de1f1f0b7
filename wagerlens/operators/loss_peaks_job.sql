-- The most that each player lost within 1, 7 and 30 days, per currency.
WITH cur AS (
  SELECT * FROM bets
  QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY status = 'pending', settled_ts DESC NULLS LAST, status) = 1),
lost AS (
  SELECT user_id, currency, settled_ts, stake - coalesce(actual_payout, 0) AS loss FROM cur
  WHERE status IN ('won', 'lost', 'cashed_out') AND user_id IS NOT NULL AND settled_ts IS NOT NULL),
spans AS (
  SELECT user_id, currency, settled_ts,
         sum(loss) OVER (w RANGE BETWEEN INTERVAL '23 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW) AS d1,
         sum(loss) OVER (w RANGE BETWEEN INTERVAL '167 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW) AS d7,
         sum(loss) OVER (w RANGE BETWEEN INTERVAL '719 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW) AS d30
  FROM lost WINDOW w AS (PARTITION BY user_id, currency ORDER BY settled_ts)),
each AS (
  SELECT user_id, currency, settled_ts, 1 AS window_days, d1 AS loss FROM spans
  UNION ALL SELECT user_id, currency, settled_ts, 7, d7 FROM spans
  UNION ALL SELECT user_id, currency, settled_ts, 30, d30 FROM spans)
SELECT user_id, currency, window_days, loss AS peak_loss, settled_ts AS peak_ts FROM each WHERE loss > 0
QUALIFY row_number() OVER (PARTITION BY user_id, currency, window_days ORDER BY loss DESC, settled_ts) = 1
