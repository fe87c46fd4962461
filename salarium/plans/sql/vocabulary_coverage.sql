-- Role names of job_role against the role vocabulary.
WITH e AS (
  SELECT unnest(entries) AS value, unnest(generate_series(0, len(entries) - 1)) AS pos
  FROM vocab_lists WHERE feature = 'role'
), codes AS (
  SELECT value AS name, max(pos)::INT AS code FROM e WHERE value IS NOT NULL GROUP BY 1
), names AS (
  SELECT name, count(*)::BIGINT AS role_ids FROM job_role GROUP BY 1
)
SELECT coalesce(n.name, c.name) AS name, n.name IS NOT NULL AS in_role, c.code,
       coalesce(n.role_ids, 0)::BIGINT AS role_ids
FROM names n FULL OUTER JOIN codes c ON n.name = c.name
