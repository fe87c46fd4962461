-- Row counts per role as in role_salary_summary (the median itself is approximate).
WITH v AS (
  SELECT *, CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d,
         regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g
  FROM vacancy
), s AS (
  SELECT v.id, ((TRY_CAST(g.a AS DOUBLE) + coalesce(TRY_CAST(nullif(g.b, '') AS DOUBLE), TRY_CAST(g.a AS DOUBLE))) / 2) * c.rate AS salary_byr
  FROM v LEFT JOIN currency_rates c ON c.currency = v.g.c AND v.g.a <> ''
  WHERE v.d < DATE '2025-01-01' AND v.salary IS NOT NULL
)
SELECT r.name AS role, count(*)::BIGINT AS rows
FROM s
LEFT JOIN vacancy_roles b ON s.id = b.vacancy_id
LEFT JOIN job_role r ON b.role_id = r.id
WHERE s.salary_byr > 400 AND s.salary_byr < 10000
GROUP BY r.name
