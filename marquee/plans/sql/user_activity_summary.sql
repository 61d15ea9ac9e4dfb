SELECT user_id, COUNT(*) AS n_rows, COUNT(DISTINCT movie_id) AS n_movies, AVG(rating) AS avg_rating,
       MIN(CASE WHEN ts <> 0 THEN ts END) AS first_ts, MAX(CASE WHEN ts <> 0 THEN ts END) AS last_ts
FROM ratings GROUP BY user_id
