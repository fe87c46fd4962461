-- Joined rows and distinct vacancies per role and publication month.
WITH v AS (
  SELECT id, CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d
  FROM vacancy
)
SELECT r.name AS role, date_trunc('month', v.d)::DATE AS month, count(*)::BIGINT AS rows,
       count(DISTINCT v.id)::BIGINT AS vacancies
FROM v LEFT JOIN vacancy_roles b ON v.id = b.vacancy_id LEFT JOIN job_role r ON b.role_id = r.id
WHERE v.d IS NOT NULL GROUP BY 1, 2
