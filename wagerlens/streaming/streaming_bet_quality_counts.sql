-- Final bet-level violation counts over every bet row, as_of 2024-07-31 00:00.
WITH b AS (SELECT count(*) FILTER (WHERE user_id IS NULL) AS a,
                  count(*) FILTER (WHERE stake <= 0) AS s,
                  count(*) FILTER (WHERE (status = 'won' AND (actual_payout IS NULL OR actual_payout <= 0))
                                      OR (status = 'lost' AND actual_payout > 0)) AS p,
                  count(*) - count(DISTINCT bet_id) AS d,
                  count(*) FILTER (WHERE settled_ts > TIMESTAMP '2024-07-31 00:00:00') AS f FROM bets)
SELECT 'null_user_id' AS "check", a AS violations FROM b UNION ALL
SELECT 'non_positive_stake', s FROM b UNION ALL
SELECT 'payout_inconsistent', p FROM b UNION ALL
SELECT 'duplicate_bet_rows', d FROM b UNION ALL
SELECT 'settled_after_as_of', f FROM b
