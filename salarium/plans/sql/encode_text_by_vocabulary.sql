-- Word ids of every vacancy text by a vocabulary of the texts before the cutoff.
WITH texts AS (
  SELECT row_number() OVER () AS n, id, {{CLEAN:title}} || ' ' || {{CLEAN:description}} AS text,
         CASE WHEN regexp_full_match(substr(published_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS d
  FROM vacancy WHERE title IS NOT NULL AND description IS NOT NULL
), lists AS (
  SELECT n, id, d, list_filter(string_split(text, ' '), lambda w: w <> '') AS words FROM texts
), vocabulary AS (
  SELECT word, (3 + row_number() OVER (ORDER BY count(*) DESC, encode(word)))::INT AS code
  FROM (SELECT unnest(words) AS word FROM lists WHERE d < DATE '2025-01-01') GROUP BY word
), places AS (
  SELECT n, unnest(words[1:254]) AS word, unnest(generate_series(1, least(len(words), 254))) AS place FROM lists
), codes AS (
  SELECT n, list(coalesce(code, 1) ORDER BY place) AS ids FROM places LEFT JOIN vocabulary USING (word) GROUP BY n
), framed AS (
  SELECT id, [2] || coalesce(ids, []::INT[]) || [3] AS ids FROM lists LEFT JOIN codes USING (n)
)
SELECT id, list_resize(ids, 256, 0) AS input_ids, list_resize(list_transform(ids, lambda x: 1), 256, 0) AS attention_mask FROM framed
