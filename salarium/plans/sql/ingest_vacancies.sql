-- Vacancies before 2025-01-01 with a salary, one row per linked role.
WITH v AS (
  SELECT *, CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d
  FROM vacancy
)
SELECT v.id, v.d AS date, v.description, v.title, v.employment, v.experience, v.salary, r.name AS role
FROM v
LEFT JOIN vacancy_roles b ON v.id = b.vacancy_id
LEFT JOIN job_role r ON b.role_id = r.id
WHERE v.d < DATE '2025-01-01' AND v.salary IS NOT NULL
