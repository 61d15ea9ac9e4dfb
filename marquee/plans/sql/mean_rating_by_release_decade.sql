WITH y AS (
  SELECT movie_id,
         MAX(CASE WHEN regexp_matches(trim(title), '\(([0-9]{4})\)$')
                  THEN CAST(regexp_extract(trim(title), '\(([0-9]{4})\)$', 1) AS INTEGER) END) AS year
  FROM movies GROUP BY movie_id),
r AS (SELECT movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT year - year % 10 AS decade, COUNT(DISTINCT r.movie_id) AS n_movies, COUNT(*) AS n_ratings,
       SUM(rating) / COUNT(*) AS avg_rating
FROM r JOIN y ON r.movie_id = y.movie_id WHERE year IS NOT NULL GROUP BY 1
