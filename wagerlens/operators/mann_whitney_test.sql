-- Mann-Whitney U per experiment metric with the tie-corrected normal approximation.
WITH a AS (SELECT experiment_id, variant, user_id FROM experiment_assignments WHERE variant IN ('control', 'treatment')),
v AS (
  SELECT a.*,
    CASE WHEN EXISTS (SELECT 1 FROM payments t WHERE t.user_id = a.user_id AND t.type = 'deposit' AND t.status = 'completed') THEN 1.0 ELSE 0.0 END AS fdr,
    (SELECT count(*) FROM bets b WHERE b.user_id = a.user_id)::DOUBLE AS bc,
    coalesce((SELECT sum(b.stake - coalesce(b.actual_payout, 0)) FROM bets b WHERE b.user_id = a.user_id AND b.status IN ('won', 'lost')), 0)::DOUBLE AS ggr,
    CASE WHEN EXISTS (SELECT 1 FROM bets b WHERE b.user_id = a.user_id AND b.bet_type = 'accumulator') THEN 1.0 ELSE 0.0 END AS acc
  FROM a),
o AS (SELECT experiment_id, 'first_deposit_rate' AS metric, variant, fdr AS x FROM v UNION ALL
      SELECT experiment_id, 'bet_count', variant, bc FROM v UNION ALL
      SELECT experiment_id, 'ggr', variant, ggr FROM v UNION ALL
      SELECT experiment_id, 'accumulator_bet_rate', variant, acc FROM v),
c AS (SELECT experiment_id, metric, x, count(*) FILTER (WHERE variant = 'control') AS cv,
             count(*) FILTER (WHERE variant = 'treatment') AS tv FROM o GROUP BY 1, 2, 3),
w AS (SELECT *, sum(cv) OVER (PARTITION BY experiment_id, metric ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM c),
g AS (SELECT experiment_id, metric, sum(cv) AS nc, sum(tv) AS nt, sum(tv * (cum - cv + cv / 2.0)) AS u,
             sum(CAST(cv + tv AS DOUBLE) ^ 3 - (cv + tv)) AS ties FROM w GROUP BY 1, 2),
s AS (SELECT *, CAST(nc AS DOUBLE) AS dc, CAST(nt AS DOUBLE) AS dt FROM g WHERE nc > 0 AND nt > 0),
q AS (SELECT *, sqrt(dc * dt / 12.0 * (dc + dt + 1.0 - ties / ((dc + dt) * (dc + dt - 1.0)))) AS sigma FROM s),
r AS (SELECT *, (greatest(u, dc * dt - u) - dc * dt / 2.0 - 0.5) / sigma AS z FROM q WHERE sigma > 0),
t AS (SELECT *, abs(z) AS zm FROM r)
SELECT experiment_id, metric, CAST(nc AS BIGINT) AS control_n, CAST(nt AS BIGINT) AS treatment_n, CAST(u AS DOUBLE) AS u,
       least(1.0, 2.0 * (1.0 - CASE WHEN z > 0 THEN 1.0 - (CASE WHEN zm > 37 THEN 0.0 WHEN zm < 7.07106781186547 THEN exp(-zm * zm / 2.0) * (((((((0.0352624965998911) * zm + 0.700383064443688) * zm + 6.37396220353165) * zm + 33.912866078383) * zm + 112.079291497871) * zm + 221.213596169931) * zm + 220.206867912376) / ((((((((0.0883883476483184) * zm + 1.75566716318264) * zm + 16.064177579207) * zm + 86.7807322029461) * zm + 296.564248779674) * zm + 637.333633378831) * zm + 793.826512519948) * zm + 440.413735824752) ELSE exp(-zm * zm / 2.0) / (zm + 1.0 / (zm + 2.0 / (zm + 3.0 / (zm + 4.0 / (zm + 0.65))))) / 2.506628274631 END) ELSE CASE WHEN zm > 37 THEN 0.0 WHEN zm < 7.07106781186547 THEN exp(-zm * zm / 2.0) * (((((((0.0352624965998911) * zm + 0.700383064443688) * zm + 6.37396220353165) * zm + 33.912866078383) * zm + 112.079291497871) * zm + 221.213596169931) * zm + 220.206867912376) / ((((((((0.0883883476483184) * zm + 1.75566716318264) * zm + 16.064177579207) * zm + 86.7807322029461) * zm + 296.564248779674) * zm + 637.333633378831) * zm + 793.826512519948) * zm + 440.413735824752) ELSE exp(-zm * zm / 2.0) / (zm + 1.0 / (zm + 2.0 / (zm + 3.0 / (zm + 4.0 / (zm + 0.65))))) / 2.506628274631 END END)) AS p_value
FROM t ORDER BY 1, 2
