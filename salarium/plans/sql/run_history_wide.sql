-- One row per run and step; each metric's latest logged value, ties to the lower value.
WITH m AS (
  SELECT * FROM run_metrics WHERE metric IN ('train_loss', 'val_loss', 'r2_score') AND step IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, step, metric ORDER BY logged_at DESC, value ASC) AS rn FROM m
)
SELECT min(experiment) AS experiment, run_id, step,
       max(value) FILTER (WHERE metric = 'train_loss' AND rn = 1) AS train_loss,
       max(value) FILTER (WHERE metric = 'val_loss' AND rn = 1) AS val_loss,
       max(value) FILTER (WHERE metric = 'r2_score' AND rn = 1) AS r2_score
FROM r GROUP BY run_id, step
