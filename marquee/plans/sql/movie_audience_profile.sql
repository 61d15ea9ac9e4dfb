WITH seg AS (
  SELECT u.user_id, upper(trim(u.gender)) AS gender,
         CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50' ELSE '50+' END AS age_band
  FROM users u
  WHERE u.age >= 18),
g AS (
  SELECT r.movie_id, s.gender, s.age_band, COUNT(*) AS n, SUM(r.rating) AS s
  FROM ratings r JOIN seg s ON r.user_id = s.user_id
  WHERE r.rating IS NOT NULL AND r.movie_id IS NOT NULL
  GROUP BY r.movie_id, s.gender, s.age_band)
SELECT movie_id, gender, age_band, n AS n_ratings, s / n AS avg_rating,
       n::DOUBLE / SUM(n) OVER (PARTITION BY movie_id) AS share
FROM g
