-- Ingested rows whose salary does not parse or lies outside (400, 10000).
WITH raw AS (
  SELECT v.id, v.d AS date, v.description, v.title, v.employment, v.experience, v.salary, r.name AS role
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d FROM vacancy) v
  LEFT JOIN vacancy_roles b ON v.id = b.vacancy_id
  LEFT JOIN job_role r ON b.role_id = r.id
  WHERE v.d < DATE '2025-01-01' AND v.salary IS NOT NULL
), sal AS (
  SELECT raw.*, CASE WHEN c.rate IS NOT NULL THEN ((TRY_CAST(g.a AS DOUBLE) + coalesce(TRY_CAST(nullif(g.b, '') AS DOUBLE), TRY_CAST(g.a AS DOUBLE))) / 2) * c.rate END AS salary_byr
  FROM (SELECT *, regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g FROM raw) raw
  LEFT JOIN currency_rates c ON c.currency = raw.g.c AND raw.g.a <> ''
)
SELECT id, role, salary, salary_byr,
       CASE WHEN salary_byr IS NULL THEN 'unparsed' ELSE 'out_of_range' END AS reason
FROM sal WHERE salary_byr IS NULL OR NOT (salary_byr > 400 AND salary_byr < 10000)
