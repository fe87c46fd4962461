-- Held-out error per run and publication month of the scored vacancy.
WITH f AS (SELECT id, min(CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(published_at, 1, 10) AS DATE) END) AS d FROM vacancy GROUP BY id),
p AS (
  SELECT * FROM predictions
  WHERE label IS NOT NULL AND NOT (CAST(label AS VARCHAR) = 'nan') AND prediction IS NOT NULL AND NOT (CAST(prediction AS VARCHAR) = 'nan')
)
SELECT p.run_id, date_trunc('month', f.d)::DATE AS month, count(*)::BIGINT AS rows,
       avg(prediction - label) AS mean_error, avg(power(prediction - label, 2)) AS mse
FROM p LEFT JOIN f ON p.vacancy_id = f.id GROUP BY 1, 2
