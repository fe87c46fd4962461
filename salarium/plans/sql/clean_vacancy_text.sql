-- Cleaned title and description of every vacancy row.
SELECT id, {{CLEAN:title}} AS title, {{CLEAN:description}} AS description FROM vacancy
