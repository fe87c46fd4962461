-- Salary strings parsed into range and currency, converted to BYR.
WITH p AS (
  SELECT id, salary, regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g FROM vacancy WHERE salary IS NOT NULL
), q AS (
  SELECT p.id, p.salary, g.a <> '' AND r.rate IS NOT NULL AS ok,
         TRY_CAST(g.a AS DOUBLE) AS lo, coalesce(TRY_CAST(nullif(g.b, '') AS DOUBLE), TRY_CAST(g.a AS DOUBLE)) AS hi,
         g.c AS cur, r.rate
  FROM p LEFT JOIN currency_rates r ON r.currency = p.g.c AND p.g.a <> ''
)
SELECT id, salary,
  CASE WHEN ok THEN lo END AS lo, CASE WHEN ok THEN hi END AS hi,
  CASE WHEN ok THEN cur END AS currency_code,
  CASE WHEN ok THEN ((lo + hi) / 2) * rate END AS salary_byr,
  coalesce(ok, false) AS ok
FROM q
