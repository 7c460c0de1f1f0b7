-- Bets whose recorded status or payout is not what their legs imply.
WITH cur AS (
  SELECT * FROM bets
  QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY status = 'pending', settled_ts DESC NULLS LAST, status) = 1),
l AS (SELECT bet_id, selection_id, min(odds_at_place) AS odds FROM bet_selections GROUP BY 1, 2),
r AS (SELECT l.*, s.result FROM l LEFT JOIN selections s USING (selection_id)),
p AS (SELECT bet_id, count(*) AS legs, count(*) FILTER (WHERE odds IS NULL) AS nulls,
             list_reduce(list(CAST(odds * 1000 AS HUGEINT)), lambda a, b: a * b) AS prod,
             bool_or(result = 'lose') AS lost, bool_or(result IS NULL) AS open, bool_or(result = 'void') AS void
      FROM r GROUP BY 1),
q AS (SELECT bet_id, legs, lost, open, void,
             CASE WHEN nulls > 0 THEN NULL ELSE
               (2 * prod + CAST(10 ** (3 * (legs - 1)) AS HUGEINT)) // (2 * CAST(10 ** (3 * (legs - 1)) AS HUGEINT)) END AS milli
      FROM p),
s AS (SELECT bet_id, milli,
             CASE WHEN lost THEN 'lost' WHEN open THEN 'pending' WHEN void THEN 'void' ELSE 'won' END AS settled_status
      FROM q),
d AS (SELECT cur.*, settled_status,
             CASE WHEN settled_status <> 'won' THEN 0
                  ELSE sign(stake) * ((2 * CAST(abs(stake) * 100 AS HUGEINT) * milli + 1000) // 2000) END AS due_cents
      FROM cur JOIN s USING (bet_id) WHERE status <> 'cashed_out')
SELECT bet_id, user_id, status AS recorded_status, settled_status, actual_payout, due_cents / 100.0 AS due_payout,
       (CAST(coalesce(actual_payout, 0) * 100 AS HUGEINT) - due_cents) / 100.0 AS payout_difference
FROM d
WHERE status <> settled_status OR abs(CAST(coalesce(actual_payout, 0) * 100 AS HUGEINT) - due_cents) > 1
