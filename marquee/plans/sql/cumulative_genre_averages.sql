WITH seg AS (
  SELECT u.user_id, o.occupation,
         CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50' ELSE '50+' END AS age_band
  FROM users u LEFT JOIN occupations o ON u.occupation_code = o.occupation_code
  WHERE u.age >= 18),
pieces AS (
  SELECT movie_id,
         UNNEST(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
  FROM movies),
pairs AS (
  SELECT s.occupation, s.age_band, s.user_id, r.movie_id, r.rating
  FROM ratings r JOIN seg s ON r.user_id = s.user_id
  WHERE r.rating IS NOT NULL AND r.movie_id IS NOT NULL),
stats AS (
  SELECT p.occupation, p.age_band, g.genre, COUNT(*) AS n, SUM(p.rating) AS s
  FROM pairs p JOIN pieces g ON p.movie_id = g.movie_id
  GROUP BY p.occupation, p.age_band, g.genre),
keyed AS (SELECT *, COALESCE(occupation, 'null') || '::' || age_band AS k FROM stats),
running AS (
  SELECT a.occupation, a.age_band, b.genre, SUM(b.n) AS n, SUM(b.s) AS s
  FROM (SELECT DISTINCT occupation, age_band, k FROM keyed) a JOIN keyed b ON b.k <= a.k
  GROUP BY a.occupation, a.age_band, b.genre)
SELECT occupation, age_band, genre, n AS run_n, s AS run_sum, s / n AS run_avg FROM running
