WITH counts AS (
  SELECT movie_id, COUNT(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
titles AS (SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id)
SELECT movie_id, titles.title, COALESCE(counts.n, 0) AS n_ratings
FROM counts FULL JOIN titles USING (movie_id)
ORDER BY n_ratings DESC, movie_id
LIMIT 10
