WITH l AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '(^|/)(ratings|users|movies)-[^/]*\.dat$', 2) AS kind,
         regexp_replace(line, '(^|[^:])(::)+$', '\1') AS stripped
  FROM dat_lines),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, '::') END AS f FROM l),
r AS (
  SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id, CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS movie_id, TRY_CAST(trim(f[3]) AS DOUBLE) AS rating
                 FROM f WHERE kind = 'ratings' AND len(f) = 4)
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL),
u AS (
  SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id, CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age, CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS occupation_code
                 FROM f WHERE kind = 'users' AND len(f) = 5)
  WHERE user_id IS NOT NULL AND age IS NOT NULL AND occupation_code IS NOT NULL),
m AS (
  SELECT * FROM (SELECT CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS movie_id, f[3] AS genres FROM f WHERE kind = 'movies' AND len(f) = 3)
  WHERE movie_id IS NOT NULL),
seg AS (
  SELECT u.user_id, o.occupation,
         CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50' ELSE '50+' END AS age_band
  FROM u LEFT JOIN occupations o ON u.occupation_code = o.occupation_code WHERE u.age >= 18),
pieces AS (
  SELECT movie_id,
         UNNEST(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre
  FROM m),
stats AS (
  SELECT s.occupation, s.age_band, g.genre, COUNT(*) AS n, SUM(r.rating) AS s
  FROM r JOIN seg s ON r.user_id = s.user_id JOIN pieces g ON r.movie_id = g.movie_id
  GROUP BY s.occupation, s.age_band, g.genre),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY occupation, age_band ORDER BY s / n DESC, genre) AS rnk FROM stats)
SELECT occupation, age_band, STRING_AGG(genre, ',' ORDER BY rnk) AS top_genres
FROM ranked WHERE rnk <= 5 GROUP BY occupation, age_band
