SELECT 'user' AS kind, user_id AS id, COUNT(*) AS n_ratings
FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, COUNT(*)
FROM ratings r WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
