-- Missing and malformed values and repeated rows of the vacancy table.
WITH codes AS (
  SELECT feature, value, max(pos)::INT AS code
  FROM (SELECT feature, unnest(entries) AS value, unnest(generate_series(0, len(entries) - 1)) AS pos FROM vocab_lists)
  WHERE value IS NOT NULL GROUP BY feature, value
),
v AS (
  SELECT *, CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d, regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g FROM vacancy
), s AS (
  SELECT v.*, c.rate FROM v LEFT JOIN currency_rates c ON c.currency = v.g.c AND v.g.a <> ''
)
SELECT 'rows' AS check_name, (SELECT count(*) FROM vacancy)::BIGINT AS value
UNION ALL SELECT 'distinct_ids', (SELECT count(DISTINCT id) FROM vacancy)::BIGINT
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM vacancy)::BIGINT - (SELECT count(*) FROM (SELECT DISTINCT * FROM vacancy))::BIGINT
UNION ALL SELECT 'null_published_at', (SELECT count(*) FROM vacancy WHERE published_at IS NULL)::BIGINT
UNION ALL SELECT 'null_description', (SELECT count(*) FROM vacancy WHERE description IS NULL)::BIGINT
UNION ALL SELECT 'null_title', (SELECT count(*) FROM vacancy WHERE title IS NULL)::BIGINT
UNION ALL SELECT 'null_employment', (SELECT count(*) FROM vacancy WHERE employment IS NULL)::BIGINT
UNION ALL SELECT 'null_experience', (SELECT count(*) FROM vacancy WHERE experience IS NULL)::BIGINT
UNION ALL SELECT 'null_salary', (SELECT count(*) FROM vacancy WHERE salary IS NULL)::BIGINT
UNION ALL SELECT 'bad_date', (SELECT count(*) FROM v WHERE published_at IS NOT NULL AND d IS NULL)::BIGINT
UNION ALL SELECT 'bad_salary', (SELECT count(*) FROM s WHERE salary IS NOT NULL AND rate IS NULL)::BIGINT
UNION ALL SELECT 'unknown_experience', (SELECT count(*) FROM vacancy WHERE experience IS NOT NULL
  AND experience NOT IN (SELECT value FROM codes WHERE feature = 'experience'))::BIGINT
UNION ALL SELECT 'unknown_employment', (SELECT count(*) FROM vacancy WHERE employment IS NOT NULL
  AND employment NOT IN (SELECT value FROM codes WHERE feature = 'employment'))::BIGINT
