-- Per experiment: the run with the lowest best validation loss, ties to the smaller run_id.
WITH v AS (SELECT * FROM run_metrics WHERE metric = 'val_loss'),
ok AS (SELECT run_id, value, step FROM v WHERE step IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')),
b AS (SELECT run_id, min(value) AS best_loss FROM ok GROUP BY run_id),
s AS (SELECT ok.run_id, min(step) AS best_step FROM ok JOIN b ON ok.run_id = b.run_id AND ok.value = b.best_loss GROUP BY ok.run_id),
best AS (
  SELECT e.experiment, e.run_id, s.best_step, b.best_loss
  FROM (SELECT run_id, min(experiment) AS experiment FROM v GROUP BY run_id) e
  LEFT JOIN b ON e.run_id = b.run_id LEFT JOIN s ON e.run_id = s.run_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY best_loss, run_id) AS rn,
         count(*) OVER (PARTITION BY experiment) AS runs
  FROM best
)
SELECT experiment, run_id, best_step, best_loss, runs::BIGINT AS runs FROM ranked WHERE rn = 1 AND best_loss IS NOT NULL
