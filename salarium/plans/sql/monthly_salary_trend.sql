-- Rows, mean and median BYR pay per publication month, 400 < salary < 10000.
WITH v AS (
  SELECT CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d,
         regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g
  FROM vacancy WHERE salary IS NOT NULL
), s AS (
  SELECT date_trunc('month', d)::DATE AS month,
         ((TRY_CAST(g.a AS DOUBLE) + coalesce(TRY_CAST(nullif(g.b, '') AS DOUBLE), TRY_CAST(g.a AS DOUBLE))) / 2) * c.rate AS salary_byr
  FROM v LEFT JOIN currency_rates c ON c.currency = v.g.c AND v.g.a <> ''
  WHERE d IS NOT NULL
)
SELECT month, count(*)::BIGINT AS rows, avg(salary_byr) AS mean_salary, quantile_cont(salary_byr, 0.5) AS median_salary
FROM s WHERE salary_byr > 400 AND salary_byr < 10000
GROUP BY month
