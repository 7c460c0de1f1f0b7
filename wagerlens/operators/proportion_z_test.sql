-- Two-proportion z-test per binary experiment metric (alpha 0.05), normal tail by Hart's approximation.
WITH o AS (
  SELECT a.experiment_id, m.metric, a.variant,
         CASE WHEN m.metric = 'first_deposit_rate' THEN
              CASE WHEN EXISTS (SELECT 1 FROM payments t WHERE t.user_id = a.user_id AND t.type = 'deposit' AND t.status = 'completed') THEN 1.0 ELSE 0.0 END
         ELSE CASE WHEN EXISTS (SELECT 1 FROM bets b WHERE b.user_id = a.user_id AND b.bet_type = 'accumulator') THEN 1.0 ELSE 0.0 END END AS v
  FROM experiment_assignments a, (VALUES ('first_deposit_rate'), ('accumulator_bet_rate')) m(metric)),
g AS (SELECT experiment_id, metric,
             count(*) FILTER (WHERE variant = 'control') AS nc, count(*) FILTER (WHERE variant = 'treatment') AS nt,
             avg(v) FILTER (WHERE variant = 'control') AS pc, avg(v) FILTER (WHERE variant = 'treatment') AS pt,
             sum(v) FILTER (WHERE variant IN ('control', 'treatment')) AS ones
      FROM o GROUP BY 1, 2),
s AS (SELECT *, ones / (nc + nt) AS p FROM g WHERE nc > 0 AND nt > 0),
z AS (SELECT *, sqrt(p * (1 - p) * (1.0 / nc + 1.0 / nt)) AS se FROM s),
zz AS (SELECT *, CASE WHEN se = 0 OR se IS NULL THEN 0.0 ELSE (pt - pc) / se END AS z FROM z),
a AS (SELECT *, abs(z) AS az FROM zz)
SELECT experiment_id, metric, nc AS control_n, nt AS treatment_n, pc AS control_rate, pt AS treatment_rate, z,
       2.0 * (1.0 - (1.0 - (CASE WHEN az > 37 THEN 0.0 WHEN az < 7.07106781186547 THEN exp(-az * az / 2.0) * (((((((0.0352624965998911) * az + 0.700383064443688) * az + 6.37396220353165) * az + 33.912866078383) * az + 112.079291497871) * az + 221.213596169931) * az + 220.206867912376) / ((((((((0.0883883476483184) * az + 1.75566716318264) * az + 16.064177579207) * az + 86.7807322029461) * az + 296.564248779674) * az + 637.333633378831) * az + 793.826512519948) * az + 440.413735824752) ELSE exp(-az * az / 2.0) / (az + 1.0 / (az + 2.0 / (az + 3.0 / (az + 4.0 / (az + 0.65))))) / 2.506628274631 END))) AS p_value,
       (pt - pc) - 1.959963984540054 * sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS ci_lower,
       (pt - pc) + 1.959963984540054 * sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS ci_upper
FROM a ORDER BY 1, 2
