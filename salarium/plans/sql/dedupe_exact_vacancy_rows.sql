-- Distinct vacancy rows over all columns.
SELECT DISTINCT id, published_at, description, title, employment, experience, salary, scraped_at FROM vacancy
