-- Players per variant to detect a 10% relative lift (alpha 0.05, power 0.80; approximate quantiles).
WITH e AS (SELECT experiment_id, metric FROM experiments WHERE metric IN ('first_deposit_rate', 'accumulator_bet_rate')),
o AS (
  SELECT a.experiment_id, e.metric,
         CASE WHEN e.metric = 'first_deposit_rate' THEN
              CASE WHEN EXISTS (SELECT 1 FROM payments t WHERE t.user_id = a.user_id AND t.type = 'deposit' AND t.status = 'completed') THEN 1.0 ELSE 0.0 END
         ELSE CASE WHEN EXISTS (SELECT 1 FROM bets b WHERE b.user_id = a.user_id AND b.bet_type = 'accumulator') THEN 1.0 ELSE 0.0 END END AS v
  FROM experiment_assignments a JOIN e USING (experiment_id) WHERE a.variant = 'control'),
b AS (SELECT experiment_id, metric, avg(v) AS p1 FROM o GROUP BY 1, 2),
q AS (SELECT *, p1 * 1.1 AS p2, (p1 + p1 * 1.1) / 2 AS m,
             sqrt(-2 * ln(1 - 0.975)) AS ta, sqrt(-2 * ln(1 - 0.8)) AS tb FROM b),
z AS (SELECT *, ta - (2.515517 + 0.802853 * ta + 0.010328 * ta * ta) / (1 + 1.432788 * ta + 0.189269 * ta * ta + 0.001308 * ta * ta * ta) AS za,
             tb - (2.515517 + 0.802853 * tb + 0.010328 * tb * tb) / (1 + 1.432788 * tb + 0.189269 * tb * tb + 0.001308 * tb * tb * tb) AS zb FROM q),
r AS (SELECT experiment_id, metric, p1 AS baseline_rate,
             CASE WHEN p2 <> p1 AND p2 > 0 AND p2 < 1 THEN
               CAST(ceil(pow(za * sqrt(2 * m * (1 - m)) + zb * sqrt(p1 * (1 - p1) + p2 * (1 - p2)), 2) / pow(p2 - p1, 2)) AS BIGINT) END AS required_per_variant
      FROM z),
s AS (SELECT experiment_id, count(*) FILTER (WHERE variant = 'control') AS control_n,
             count(*) FILTER (WHERE variant = 'treatment') AS treatment_n FROM experiment_assignments GROUP BY 1)
SELECT r.experiment_id, r.metric, r.baseline_rate, r.required_per_variant, coalesce(s.control_n, 0) AS control_n,
       coalesce(s.treatment_n, 0) AS treatment_n,
       coalesce(s.control_n >= r.required_per_variant AND s.treatment_n >= r.required_per_variant, false) AS enough
FROM r LEFT JOIN s USING (experiment_id) ORDER BY 1
