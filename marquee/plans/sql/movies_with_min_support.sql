WITH stats AS (
  SELECT movie_id, COUNT(*) AS n_ratings, SUM(rating) / COUNT(*) AS avg_rating
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY movie_id HAVING COUNT(*) >= 40),
titles AS (SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id)
SELECT stats.movie_id, titles.title, n_ratings, avg_rating
FROM stats LEFT JOIN titles ON stats.movie_id = titles.movie_id
