WITH t AS (SELECT movie_id, title, trim(title) AS tt FROM movies),
y AS (
  SELECT *,
         CASE WHEN regexp_matches(tt, '\(([0-9]{4})\)$')
              THEN CAST(regexp_extract(tt, '\(([0-9]{4})\)$', 1) AS INTEGER) END AS year,
         CASE WHEN regexp_matches(tt, '\(([0-9]{4})\)$')
              THEN regexp_replace(tt, ' ?\(([0-9]{4})\)$', '') ELSE tt END AS rest
  FROM t)
SELECT movie_id, title, regexp_replace(rest, '^(.*), (The|A|An)$', '\2 \1') AS name, year FROM y
