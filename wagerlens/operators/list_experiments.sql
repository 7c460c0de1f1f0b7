-- Every experiment with its number of assignments, by id.
SELECT e.experiment_id, e.name, e.metric, e.status, e.start_ts, e.end_ts, e.min_sample_size,
       (SELECT count(*) FROM experiment_assignments a WHERE a.experiment_id = e.experiment_id) AS total_assignments
FROM experiments e ORDER BY 1
