WITH seg AS (
  SELECT u.user_id, u.gender, o.occupation,
         CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50' ELSE '50+' END AS age_band
  FROM users u LEFT JOIN occupations o ON u.occupation_code = o.occupation_code
  WHERE u.age >= 18),
pairs AS (
  SELECT s.gender, s.occupation, s.age_band, s.user_id, r.movie_id, r.rating
  FROM ratings r JOIN seg s ON r.user_id = s.user_id
  WHERE r.rating IS NOT NULL AND r.movie_id IS NOT NULL)
SELECT CASE WHEN GROUPING(gender) = 1 THEN '-' ELSE 'g' END
       || CASE WHEN GROUPING(age_band) = 1 THEN '-' ELSE 'a' END
       || CASE WHEN GROUPING(occupation) = 1 THEN '-' ELSE 'o' END AS level,
       gender, age_band, occupation, COUNT(*) AS n_ratings, SUM(rating) / COUNT(*) AS avg_rating
FROM pairs GROUP BY CUBE (gender, age_band, occupation)
