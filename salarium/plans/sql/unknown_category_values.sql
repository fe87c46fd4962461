-- Category values of ingested rows without a vocabulary code, with counts.
WITH raw AS (
  SELECT v.id, v.d AS date, v.description, v.title, v.employment, v.experience, v.salary, r.name AS role
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d FROM vacancy) v
  LEFT JOIN vacancy_roles b ON v.id = b.vacancy_id
  LEFT JOIN job_role r ON b.role_id = r.id
  WHERE v.d < DATE '2025-01-01' AND v.salary IS NOT NULL
), codes AS (
  SELECT feature, value, max(pos)::INT AS code
  FROM (SELECT feature, unnest(entries) AS value, unnest(generate_series(0, len(entries) - 1)) AS pos FROM vocab_lists)
  WHERE value IS NOT NULL GROUP BY feature, value
),
items AS (
  SELECT 'experience' AS feature, experience AS value FROM raw
  UNION ALL SELECT 'employment', employment FROM raw
  UNION ALL SELECT 'role', role FROM raw
)
SELECT i.feature, i.value, count(*)::BIGINT AS rows
FROM items i LEFT JOIN codes c ON c.feature = i.feature AND c.value = i.value
WHERE c.code IS NULL GROUP BY i.feature, i.value
