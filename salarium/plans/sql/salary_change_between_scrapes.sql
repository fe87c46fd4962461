-- Ids whose parsed BYR pay differs between scrapes; first and last by scrape time.
WITH p AS (
  SELECT v.id, v.scraped_at,
         ((TRY_CAST(g.a AS DOUBLE) + coalesce(TRY_CAST(nullif(g.b, '') AS DOUBLE), TRY_CAST(g.a AS DOUBLE))) / 2) * c.rate AS s
  FROM (SELECT *, regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g FROM vacancy) v
  JOIN currency_rates c ON c.currency = v.g.c AND v.g.a <> ''
), a AS (
  SELECT id, arg_min(s, (scraped_at, s)) AS first_salary, arg_max(s, (scraped_at, s)) AS last_salary,
         min(s) AS lo, max(s) AS hi
  FROM p GROUP BY id
)
SELECT id, first_salary, last_salary, last_salary / first_salary - 1 AS change FROM a WHERE lo <> hi
