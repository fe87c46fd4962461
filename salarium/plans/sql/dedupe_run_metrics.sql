-- Distinct metric records.
SELECT DISTINCT experiment, run_id, metric, step, value, logged_at FROM run_metrics
