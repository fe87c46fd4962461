-- Pay of postings with a word, relative to the same role, experience and employment.
WITH codes AS (
  SELECT feature, value, max(pos)::INT AS code
  FROM (SELECT feature, unnest(entries) AS value, unnest(generate_series(0, len(entries) - 1)) AS pos FROM vocab_lists)
  WHERE value IS NOT NULL GROUP BY feature, value
), sal AS (
  SELECT b.*, CASE WHEN c.rate IS NOT NULL THEN ((TRY_CAST(g.a AS DOUBLE) + coalesce(TRY_CAST(nullif(g.b, '') AS DOUBLE), TRY_CAST(g.a AS DOUBLE))) / 2) * c.rate END AS salary_byr
  FROM (SELECT *, regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g FROM board_postings) b
  LEFT JOIN currency_rates c ON c.currency = b.g.c AND b.g.a <> ''
), rows AS (
  SELECT sal.id, {{CLEAN:sal.description}} AS description, ln(1 + sal.salary_byr) AS label, e.code AS x, m.code AS m, r.code AS r
  FROM sal
  JOIN codes e ON e.feature = 'experience' AND e.value = sal.experience
  JOIN codes m ON m.feature = 'employment' AND m.value = sal.employment
  JOIN codes r ON r.feature = 'role' AND r.value = sal.role
  WHERE sal.salary_byr > 400 AND sal.salary_byr < 10000 AND sal.title IS NOT NULL AND sal.description IS NOT NULL
), surplus AS (
  SELECT description, label - avg(label) OVER (PARTITION BY x, m, r) AS surplus FROM rows
), words AS (
  SELECT unnest(list_distinct(string_split(description, ' '))) AS word, surplus FROM surplus
)
SELECT word, count(*)::BIGINT AS postings, exp(avg(surplus)) AS pay_ratio FROM words WHERE word <> '' GROUP BY word
