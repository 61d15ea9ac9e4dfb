WITH titles AS (SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id)
SELECT r.user_id, r.movie_id, r.rating, r.ts, titles.title
FROM ratings r LEFT JOIN titles ON r.movie_id = titles.movie_id
