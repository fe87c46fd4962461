-- Steps whose validation loss is strictly below every earlier non-NaN loss of the run.
WITH s AS (
  SELECT run_id, step, min(value) AS loss FROM run_metrics
  WHERE metric = 'val_loss' AND step IS NOT NULL GROUP BY run_id, step
), w AS (
  SELECT *, min(CASE WHEN NOT (CAST(loss AS VARCHAR) = 'nan') THEN loss END)
              OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM s
)
SELECT run_id, step, loss, coalesce(NOT (CAST(loss AS VARCHAR) = 'nan') AND (earlier IS NULL OR loss < earlier), false) AS improved FROM w
