SELECT movie_id, MAX(title) AS title
FROM movies m WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id)
GROUP BY movie_id
