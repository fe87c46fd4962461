-- Held-out metrics of each run in long format at step 0, under the run's experiment.
WITH p AS (
  SELECT *, label IS NOT NULL AND NOT (CAST(label AS VARCHAR) = 'nan') AND prediction IS NOT NULL AND NOT (CAST(prediction AS VARCHAR) = 'nan') AS used
  FROM predictions
), m AS (
  SELECT run_id, avg(power(prediction - label, 2)) FILTER (WHERE used) AS mse,
         var_pop(label) FILTER (WHERE used) AS vy,
         sqrt(avg(power(exp(prediction) - exp(label), 2)) FILTER (WHERE used)) AS rmse,
         avg(abs(exp(prediction) - exp(label))) FILTER (WHERE used) AS mae
  FROM p GROUP BY run_id
), b AS (
  SELECT run_id, avg(bm) AS test_loss FROM (
    SELECT run_id, batch, avg(power(prediction - label, 2)) AS bm FROM p WHERE used GROUP BY run_id, batch
  ) GROUP BY run_id
), e AS (SELECT run_id, min(experiment) AS experiment FROM run_metrics GROUP BY run_id),
w AS (
  SELECT m.run_id, b.test_loss, CASE WHEN vy > 0 THEN 1 - mse / vy END AS r2, rmse, mae
  FROM m LEFT JOIN b ON m.run_id = b.run_id
)
SELECT e.experiment, w.run_id, x.metric, 0 AS step, x.value
FROM w LEFT JOIN e ON w.run_id = e.run_id,
LATERAL (VALUES ('test_loss', w.test_loss), ('r2', w.r2), ('rmse', w.rmse), ('mae', w.mae)) x(metric, value)
