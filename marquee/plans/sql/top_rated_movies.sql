SELECT movie_id, SUM(rating) / COUNT(*) AS avg_rating
FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id
HAVING COUNT(*) >= 40
ORDER BY avg_rating DESC, movie_id
LIMIT 20
