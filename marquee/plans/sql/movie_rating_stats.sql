SELECT movie_id, COUNT(*) AS n_ratings, SUM(rating) AS sum_rating, SUM(rating) / COUNT(*) AS avg_rating
FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id
