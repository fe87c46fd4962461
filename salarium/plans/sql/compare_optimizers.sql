-- Best-validation-loss statistics per (optimizer, lr).
WITH v AS (SELECT * FROM run_metrics WHERE metric = 'val_loss'),
ok AS (SELECT run_id, value FROM v WHERE step IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan')),
best AS (
  SELECT e.run_id, b.best_loss
  FROM (SELECT DISTINCT run_id FROM v) e
  LEFT JOIN (SELECT run_id, min(value) AS best_loss FROM ok GROUP BY run_id) b ON e.run_id = b.run_id
), p AS (
  SELECT run_id, max(value) FILTER (WHERE key = 'optimizer') AS optimizer, max(value) FILTER (WHERE key = 'lr') AS lr
  FROM run_params GROUP BY run_id
)
SELECT p.optimizer, p.lr, count(*)::BIGINT AS runs, count(best_loss)::BIGINT AS scored,
       avg(best_loss) AS mean_best_loss, min(best_loss) AS min_best_loss
FROM best LEFT JOIN p ON best.run_id = p.run_id GROUP BY p.optimizer, p.lr
