-- Salaries at or beyond the bounds per publication month and stated currency.
WITH p AS (
  SELECT CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN date_trunc('month', try_cast(substr(published_at, 1, 10) AS DATE))::DATE END AS month,
         regexp_extract(salary, '{{SALARY_RE}}', ['a', 'b', 'c']) AS g
  FROM vacancy WHERE salary IS NOT NULL
), q AS (
  SELECT month, r.currency AS currency_code,
         (TRY_CAST(g.a AS DOUBLE) + coalesce(TRY_CAST(nullif(g.b, '') AS DOUBLE), TRY_CAST(g.a AS DOUBLE))) / 2 * r.rate AS byr
  FROM p LEFT JOIN currency_rates r ON r.currency = p.g.c AND p.g.a <> ''
)
SELECT month, currency_code, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE byr <= 400))::BIGINT AS too_low,
       (count(*) FILTER (WHERE byr >= 10000))::BIGINT AS too_high,
       (count(*) FILTER (WHERE byr <= 400 OR byr >= 10000)) / count(*)::DOUBLE AS cut_share
FROM q GROUP BY ALL
