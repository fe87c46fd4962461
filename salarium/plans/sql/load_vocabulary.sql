-- (feature, value, code, width): last zero-based position of each listed value.
WITH e AS (
  SELECT feature, unnest(entries) AS value, unnest(generate_series(0, len(entries) - 1)) AS pos,
         len(entries) AS width
  FROM vocab_lists
)
SELECT feature, value, max(pos)::INT AS code, max(width)::INT AS width
FROM e WHERE value IS NOT NULL GROUP BY feature, value
