-- Share of each parsed currency among rows with a salary; unparsable ones as null.
WITH p AS (
  SELECT regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g FROM vacancy WHERE salary IS NOT NULL
), c AS (
  SELECT CASE WHEN r.rate IS NOT NULL THEN p.g.c END AS currency_code
  FROM p LEFT JOIN currency_rates r ON r.currency = p.g.c AND p.g.a <> ''
)
SELECT currency_code, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share
FROM c GROUP BY currency_code
