WITH seg AS (
  SELECT u.user_id, u.gender, o.occupation,
         CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50' ELSE '50+' END AS age_band
  FROM users u LEFT JOIN occupations o ON u.occupation_code = o.occupation_code
  WHERE u.age >= 18),
pairs AS (
  SELECT s.gender, s.occupation, s.age_band, s.user_id, r.movie_id, r.rating
  FROM ratings r JOIN seg s ON r.user_id = s.user_id
  WHERE r.rating IS NOT NULL AND r.movie_id IS NOT NULL),
c AS (SELECT occupation, age_band, movie_id, COUNT(*) AS n FROM pairs GROUP BY occupation, age_band, movie_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY occupation, age_band ORDER BY n DESC, movie_id) AS rnk FROM c)
SELECT occupation, age_band, CAST(rnk AS INTEGER) AS rank, movie_id, n AS n_ratings FROM r WHERE rnk <= 10
