-- Runs with a NaN training metric, first NaN step and number of logged steps.
WITH m AS (SELECT * FROM run_metrics WHERE metric IN ('train_loss', 'val_loss', 'r2_score'))
SELECT min(experiment) AS experiment, run_id,
       min(step) FILTER (WHERE (CAST(value AS VARCHAR) = 'nan'))::INT AS first_nan_step, count(DISTINCT step)::BIGINT AS steps
FROM m GROUP BY run_id HAVING bool_or((CAST(value AS VARCHAR) = 'nan'))
