-- Rows, rows scraped more than 30 days after publication, and the largest lag per month.
WITH v AS (
  SELECT CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d,
         CAST(timezone('UTC', scraped_at) AS DATE) AS sd
  FROM vacancy
)
SELECT date_trunc('month', d)::DATE AS month, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE sd - d > 30)::BIGINT AS late_rows, max(sd - d)::INT AS max_lag_days
FROM v WHERE d IS NOT NULL GROUP BY 1
