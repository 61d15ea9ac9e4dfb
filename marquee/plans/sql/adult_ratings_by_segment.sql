WITH seg AS (
  SELECT u.user_id, o.occupation,
         CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50' ELSE '50+' END AS age_band
  FROM users u LEFT JOIN occupations o ON u.occupation_code = o.occupation_code
  WHERE u.age >= 18),
pairs AS (
  SELECT s.occupation, s.age_band, s.user_id, r.movie_id, r.rating
  FROM ratings r JOIN seg s ON r.user_id = s.user_id
  WHERE r.rating IS NOT NULL AND r.movie_id IS NOT NULL)
SELECT age_band, occupation, user_id, movie_id, rating FROM pairs
