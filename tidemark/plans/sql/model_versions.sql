-- Run-log summary per registered model.
WITH latest AS (
  SELECT model_name, model_version, run_id, accuracy,
         row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC, started_at DESC, run_id DESC) AS rn
  FROM model_runs WHERE model_version IS NOT NULL)
SELECT r.model_name, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
       count(*) FILTER (WHERE trigger = 'drift') AS drift_runs,
       CAST(any_value(l.model_version) AS INTEGER) AS latest_version,
       any_value(l.run_id) AS latest_run_id, any_value(l.accuracy) AS latest_accuracy,
       CAST(coalesce(any_value(l.model_version) + 1, 1) AS INTEGER) AS next_version
FROM model_runs r LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l ON l.model_name = r.model_name
GROUP BY r.model_name
