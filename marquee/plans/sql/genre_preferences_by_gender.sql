WITH gseg AS (SELECT user_id, upper(trim(gender)) AS gender FROM users WHERE age >= 18),
pieces AS (
  SELECT movie_id,
         UNNEST(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
  FROM movies),
stats AS (
  SELECT s.gender, p.genre, COUNT(*) AS n, SUM(r.rating) AS s
  FROM ratings r JOIN gseg s ON r.user_id = s.user_id JOIN pieces p ON r.movie_id = p.movie_id
  WHERE r.rating IS NOT NULL
  GROUP BY s.gender, p.genre),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY gender ORDER BY s / n DESC, genre) AS rnk FROM stats)
SELECT gender, STRING_AGG(genre, ',' ORDER BY rnk) AS top_genres FROM ranked WHERE rnk <= 5 GROUP BY gender
