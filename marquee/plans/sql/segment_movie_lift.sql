WITH seg AS (
  SELECT u.user_id, o.occupation,
         CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50' ELSE '50+' END AS age_band
  FROM users u LEFT JOIN occupations o ON u.occupation_code = o.occupation_code
  WHERE u.age >= 18),
pairs AS (
  SELECT s.occupation, s.age_band, r.movie_id
  FROM ratings r JOIN seg s ON r.user_id = s.user_id
  WHERE r.rating IS NOT NULL AND r.movie_id IS NOT NULL),
c AS (SELECT occupation, age_band, movie_id, COUNT(*) AS n FROM pairs GROUP BY occupation, age_band, movie_id),
st AS (SELECT occupation, age_band, SUM(n) AS seg_n FROM c GROUP BY occupation, age_band),
mt AS (SELECT movie_id, SUM(n) AS movie_n FROM c GROUP BY movie_id),
tot AS (SELECT SUM(n) AS all_n FROM c),
scored AS (
  SELECT c.occupation, c.age_band, c.movie_id, c.n,
         c.n::DOUBLE / st.seg_n AS segment_share,
         mt.movie_n::DOUBLE / tot.all_n AS overall_share,
         c.n::DOUBLE / mt.movie_n AS within
  FROM c
  JOIN st ON c.occupation IS NOT DISTINCT FROM st.occupation AND c.age_band = st.age_band
  JOIN mt ON c.movie_id = mt.movie_id
  CROSS JOIN tot
  WHERE c.n >= 10),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY occupation, age_band ORDER BY within DESC, movie_id) AS rnk
      FROM scored)
SELECT occupation, age_band, CAST(rnk AS INTEGER) AS rank, movie_id, n AS n_ratings,
       segment_share, overall_share, segment_share / overall_share AS lift
FROM r WHERE rnk <= 10
