-- Distinct vacancy ids per role of ingested rows (the job's estimate is exact below 1000).
WITH v AS (
  SELECT id, salary, CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d
  FROM vacancy
)
SELECT r.name AS role, count(DISTINCT v.id)::BIGINT AS vacancies
FROM v LEFT JOIN vacancy_roles b ON v.id = b.vacancy_id LEFT JOIN job_role r ON b.role_id = r.id
WHERE v.d < DATE '2025-01-01' AND v.salary IS NOT NULL
GROUP BY 1
