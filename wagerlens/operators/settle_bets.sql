-- Combined odds, settlement status and potential payout of every bet with legs.
WITH l AS (SELECT bet_id, selection_id, min(odds_at_place) AS odds FROM bet_selections GROUP BY 1, 2),
r AS (SELECT l.*, s.result FROM l LEFT JOIN selections s USING (selection_id)),
p AS (SELECT bet_id, count(*) AS legs, count(*) FILTER (WHERE odds IS NULL) AS nulls,
             list_reduce(list(CAST(odds * 1000 AS HUGEINT)), lambda a, b: a * b) AS prod,
             bool_or(result = 'lose') AS lost, bool_or(result IS NULL) AS open, bool_or(result = 'void') AS void
      FROM r GROUP BY 1),
q AS (SELECT bet_id, legs, lost, open, void,
             CASE WHEN nulls > 0 THEN NULL ELSE
               (2 * prod + CAST(10 ** (3 * (legs - 1)) AS HUGEINT)) // (2 * CAST(10 ** (3 * (legs - 1)) AS HUGEINT)) END AS milli
      FROM p),
st AS (SELECT bet_id, max(stake) AS stake FROM bets GROUP BY 1),
x AS (SELECT q.*, CAST(st.stake * 100 AS HUGEINT) * q.milli AS pp FROM q LEFT JOIN st USING (bet_id))
SELECT bet_id, legs, CAST(milli AS DOUBLE) / 1000.0 AS combined_odds,
       CASE WHEN lost THEN 'lost' WHEN open THEN 'pending' WHEN void THEN 'void' ELSE 'won' END AS settled_status,
       sign(pp) * CAST((2 * abs(pp) + 1000) // 2000 AS DOUBLE) / 100.0 AS potential_payout
FROM x
