-- One-hot category vector and log label of model rows with all three codes.
WITH raw AS (
  SELECT v.id, v.description, v.title, v.employment, v.experience, v.salary, r.name AS role
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d FROM vacancy) v
  LEFT JOIN vacancy_roles b ON v.id = b.vacancy_id
  LEFT JOIN job_role r ON b.role_id = r.id
  WHERE v.d < DATE '2025-01-01' AND v.salary IS NOT NULL
), codes AS (
  SELECT feature, value, max(pos)::INT AS code
  FROM (SELECT feature, unnest(entries) AS value, unnest(generate_series(0, len(entries) - 1)) AS pos FROM vocab_lists)
  WHERE value IS NOT NULL GROUP BY feature, value
), sal AS (
  SELECT raw.*, CASE WHEN c.rate IS NOT NULL THEN ((TRY_CAST(g.a AS DOUBLE) + coalesce(TRY_CAST(nullif(g.b, '') AS DOUBLE), TRY_CAST(g.a AS DOUBLE))) / 2) * c.rate END AS salary_byr
  FROM (SELECT *, regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g FROM raw) raw
  LEFT JOIN currency_rates c ON c.currency = raw.g.c AND raw.g.a <> ''
), pre AS (
  SELECT sal.id, {{CLEAN:sal.description}} AS description, {{CLEAN:sal.title}} AS title,
         e.code AS experience, m.code AS employment, r.code AS role, sal.salary_byr AS salary
  FROM sal
  LEFT JOIN codes e ON e.feature = 'experience' AND e.value = sal.experience
  LEFT JOIN codes m ON m.feature = 'employment' AND m.value = sal.employment
  LEFT JOIN codes r ON r.feature = 'role' AND r.value = sal.role
  WHERE sal.salary_byr > 400 AND sal.salary_byr < 10000
),
w AS (
  SELECT max(len(entries)) FILTER (WHERE feature = 'experience') AS we,
         max(len(entries)) FILTER (WHERE feature = 'employment') AS wm,
         max(len(entries)) FILTER (WHERE feature = 'role') AS wr
  FROM vocab_lists
)
SELECT pre.id,
       list_transform(generate_series(0, w.we + w.wm + w.wr - 1),
         lambda i: CASE WHEN i = pre.experience OR i = w.we + pre.employment OR i = w.we + w.wm + pre.role
                        THEN 1.0 ELSE 0.0 END)::FLOAT[] AS features,
       ln(1 + pre.salary) AS label
FROM pre, w
WHERE pre.experience IS NOT NULL AND pre.employment IS NOT NULL AND pre.role IS NOT NULL
