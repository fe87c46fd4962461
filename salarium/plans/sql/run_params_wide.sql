-- One row per run with the main training parameters as text.
SELECT run_id,
  max(value) FILTER (WHERE key = 'optimizer') AS optimizer, max(value) FILTER (WHERE key = 'lr') AS lr,
  max(value) FILTER (WHERE key = 'batch_size') AS batch_size, max(value) FILTER (WHERE key = 'epochs') AS epochs,
  max(value) FILTER (WHERE key = 'grad_accum') AS grad_accum, max(value) FILTER (WHERE key = 'max_length') AS max_length
FROM run_params GROUP BY run_id
