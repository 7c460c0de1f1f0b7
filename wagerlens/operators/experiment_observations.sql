-- Each defined metric per assignment over the player's whole history.
WITH a AS (SELECT experiment_id, variant, user_id FROM experiment_assignments),
v AS (
  SELECT a.*,
    CASE WHEN EXISTS (SELECT 1 FROM payments t WHERE t.user_id = a.user_id AND t.type = 'deposit' AND t.status = 'completed') THEN 1.0 ELSE 0.0 END AS fdr,
    (SELECT count(*) FROM bets b WHERE b.user_id = a.user_id)::DOUBLE AS bc,
    coalesce((SELECT sum(b.stake - coalesce(b.actual_payout, 0)) FROM bets b WHERE b.user_id = a.user_id AND b.status IN ('won', 'lost')), 0)::DOUBLE AS ggr,
    CASE WHEN EXISTS (SELECT 1 FROM bets b WHERE b.user_id = a.user_id AND b.bet_type = 'accumulator') THEN 1.0 ELSE 0.0 END AS acc
  FROM a)
SELECT experiment_id, 'first_deposit_rate' AS metric, variant, user_id, fdr AS metric_value FROM v UNION ALL
SELECT experiment_id, 'bet_count', variant, user_id, bc FROM v UNION ALL
SELECT experiment_id, 'ggr', variant, user_id, ggr FROM v UNION ALL
SELECT experiment_id, 'accumulator_bet_rate', variant, user_id, acc FROM v
