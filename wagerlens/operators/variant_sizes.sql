-- Assigned players per experiment and variant.
SELECT experiment_id, variant, count(*) AS n FROM experiment_assignments GROUP BY 1, 2 ORDER BY 1, 2
