-- Every vacancy row exactly once.
SELECT id, published_at, description, title, employment, experience, salary, scraped_at FROM vacancy
