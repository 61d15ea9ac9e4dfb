WITH seg AS (
  SELECT u.user_id, o.occupation,
         CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50' ELSE '50+' END AS age_band
  FROM users u LEFT JOIN occupations o ON u.occupation_code = o.occupation_code
  WHERE u.age >= 18),
c AS (
  SELECT s.occupation, s.age_band, r.movie_id, COUNT(*) AS n, SUM(r.rating) AS sm
  FROM ratings r JOIN seg s ON r.user_id = s.user_id
  WHERE r.rating IS NOT NULL AND r.movie_id IS NOT NULL
  GROUP BY s.occupation, s.age_band, r.movie_id
  HAVING COUNT(*) >= 20),
r AS (SELECT *, sm / n AS a, ROW_NUMBER() OVER (PARTITION BY occupation, age_band ORDER BY sm / n DESC, movie_id) AS rnk
      FROM c)
SELECT occupation, age_band, CAST(rnk AS INTEGER) AS rank, movie_id, a AS avg_rating, n AS n_ratings
FROM r WHERE rnk <= 10
