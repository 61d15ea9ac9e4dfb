WITH c AS (
  SELECT movie_id, rating, COUNT(*) AS n FROM ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id, rating)
SELECT movie_id, rating, n AS n_ratings, n / SUM(n) OVER (PARTITION BY movie_id) AS share FROM c
