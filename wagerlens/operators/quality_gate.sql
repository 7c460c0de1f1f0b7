-- The eight quality checks with as_of 2024-07-31 00:00, with the same details text.
WITH b AS (SELECT count(*) FILTER (WHERE user_id IS NULL) AS d1,
                  count(*) FILTER (WHERE stake <= 0) AS d3,
                  count(*) FILTER (WHERE settled_ts > TIMESTAMP '2024-07-31 00:00:00') AS d4,
                  count(*) FILTER (WHERE (status = 'won' AND (actual_payout IS NULL OR actual_payout <= 0))
                                      OR (status = 'lost' AND actual_payout > 0)) AS d5,
                  count(*) - count(DISTINCT bet_id) AS d6 FROM bets),
o AS (SELECT count(*) AS d2 FROM bets b WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.user_id = b.user_id)),
s AS (SELECT count(*) FILTER (WHERE odds < 1 OR odds > 1000) AS d7 FROM selections),
e AS (SELECT experiment_id FROM experiment_assignments GROUP BY 1
      HAVING abs(10 * count(*) FILTER (WHERE variant = 'control') - 5 * count(*)) > count(*)),
x AS (SELECT count(*) AS d8, string_agg(CAST(experiment_id AS VARCHAR), ', ' ORDER BY experiment_id) AS ids FROM e),
r AS (
  SELECT 0 AS o, 'no_null_user_ids' AS "check", d1 AS violations, d1 || ' bets with NULL user_id' AS details FROM b UNION ALL
  SELECT 1, 'no_orphan_bets', d2, d2 || ' bets whose user_id matches no player (NULL included)' FROM o UNION ALL
  SELECT 2, 'no_negative_stakes', d3, d3 || ' bets with stake <= 0' FROM b UNION ALL
  SELECT 3, 'no_future_settled_dates', d4, d4 || ' bets settled after the as-of time' FROM b UNION ALL
  SELECT 4, 'stake_vs_payout_consistency', d5, d5 || ' won bets paying NULL or <= 0, or lost bets paying > 0' FROM b UNION ALL
  SELECT 5, 'no_duplicate_bets', d6, d6 || ' bet rows beyond one per distinct bet_id' FROM b UNION ALL
  SELECT 6, 'selection_odds_range', d7, d7 || ' selections with odds outside [1, 1000]' FROM s UNION ALL
  SELECT 7, 'experiment_variant_balance', d8,
         CASE WHEN d8 = 0 THEN 'all balanced' ELSE 'unbalanced experiments: ' || ids END FROM x)
SELECT "check", violations = 0 AS passed, CAST(violations AS BIGINT) AS violations, details FROM r ORDER BY o
