WITH p AS (
  SELECT movie_id,
         CASE WHEN genres IS NULL OR regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END AS pieces
  FROM movies)
SELECT movie_id, UNNEST(pieces) AS genre, CAST(UNNEST(generate_series(1, len(pieces))) AS INTEGER) AS position
FROM p
