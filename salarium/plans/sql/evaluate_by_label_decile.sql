-- Held-out error per decile of the true label within each run.
WITH p AS (
  SELECT * FROM predictions
  WHERE label IS NOT NULL AND NOT (CAST(label AS VARCHAR) = 'nan')
    AND prediction IS NOT NULL AND NOT (CAST(prediction AS VARCHAR) = 'nan')
), q AS (
  SELECT run_id, quantile_cont(label, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e FROM p GROUP BY run_id
)
SELECT p.run_id, len(list_filter(q.e, lambda x: x < p.label))::INT AS bin, count(*)::BIGINT AS rows,
       avg(p.prediction - p.label) AS mean_error, avg(abs(exp(p.prediction) - exp(p.label))) AS mae
FROM p JOIN q ON p.run_id = q.run_id GROUP BY 1, 2
