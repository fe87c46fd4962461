-- Held-out metrics per run and role; a null role is its own group.
WITH p AS (
  SELECT *, label IS NOT NULL AND NOT (CAST(label AS VARCHAR) = 'nan') AND prediction IS NOT NULL AND NOT (CAST(prediction AS VARCHAR) = 'nan') AS used
  FROM predictions
), m AS (
  SELECT run_id, role_id, count(*) FILTER (WHERE used)::BIGINT AS rows,
         avg(power(prediction - label, 2)) FILTER (WHERE used) AS mse,
         var_pop(label) FILTER (WHERE used) AS vy,
         sqrt(avg(power(exp(prediction) - exp(label), 2)) FILTER (WHERE used)) AS rmse,
         avg(abs(exp(prediction) - exp(label))) FILTER (WHERE used) AS mae
  FROM p GROUP BY run_id, role_id
)
SELECT run_id, role_id, rows, mse, CASE WHEN vy > 0 THEN 1 - mse / vy END AS r2, rmse, mae FROM m
