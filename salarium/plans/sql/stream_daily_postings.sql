-- Rows and distinct vacancies per publication day.
WITH v AS (SELECT id, CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS day FROM vacancy)
SELECT day, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS vacancies FROM v WHERE day IS NOT NULL GROUP BY day
