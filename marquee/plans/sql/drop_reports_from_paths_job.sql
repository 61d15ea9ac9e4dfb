WITH profiles AS ({{user_profile_history_job}}),
catalog AS ({{upsert_movie_catalog}}),
file_lines AS (
  SELECT 'ratings' AS kind, regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS d, line
  FROM dat_lines WHERE regexp_matches(file_name, '(^|/)ratings-[^/]*\.dat$')
  UNION ALL
  SELECT 'users', NULL, concat_ws('::', user_id, coalesce(gender, ''), coalesce(CAST(age AS VARCHAR), ''),
                                  coalesce(CAST(occupation_code AS VARCHAR), ''), coalesce(zip, ''))
  FROM profiles WHERE valid_to IS NULL
  UNION ALL
  SELECT 'movies', NULL, concat_ws('::', movie_id, coalesce(title, ''), coalesce(genres, '')) FROM catalog),
dates AS (SELECT DISTINCT regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS d FROM dat_lines),
stripped AS (SELECT *, regexp_replace(line, '(^|[^:])(::)+$', '\1') AS s FROM file_lines),
f AS (SELECT kind, d, CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, '::') END AS f FROM stripped),
r AS (SELECT d, f[1] AS user_id, f[2] AS movie_id, TRY_CAST(trim(f[3]) AS DOUBLE) AS rating FROM f WHERE kind = 'ratings' AND len(f) = 4),
m AS (SELECT f[1] AS movie_id, f[2] AS title, f[3] AS genres FROM f WHERE kind = 'movies' AND len(f) = 3),
u AS (
  SELECT f[1] AS user_id, CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS code
  FROM f WHERE kind = 'users' AND len(f) = 5),
most AS (
  SELECT d, movie_id, max(title) AS title, count(one) AS n
  FROM (SELECT d, movie_id, NULL AS title, 1 AS one FROM r UNION ALL SELECT d, movie_id, title, NULL FROM m, dates)
  GROUP BY d, movie_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY d ORDER BY count(one) DESC, movie_id) <= 10),
top AS (
  SELECT d, movie_id, sum(rating) / count(*) AS mean FROM r WHERE rating IS NOT NULL GROUP BY d, movie_id HAVING count(*) >= 40
  QUALIFY ROW_NUMBER() OVER (PARTITION BY d ORDER BY mean DESC, movie_id) <= 20),
seg AS (
  SELECT user_id, coalesce(occupation, 'null') || CASE WHEN age <= 35 THEN '::18-35' WHEN age <= 50 THEN '::36-50' ELSE '::50+' END AS segment
  FROM u LEFT JOIN occupations ON code = occupation_code WHERE age >= 18 AND code IS NOT NULL),
pieces AS (
  SELECT movie_id, UNNEST(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
                               ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre FROM m),
ranked AS (
  SELECT d, segment, genre, ROW_NUMBER() OVER (PARTITION BY d, segment ORDER BY sum(rating) / count(*) DESC, genre) AS rank
  FROM r JOIN seg USING (user_id) JOIN pieces USING (movie_id) WHERE rating IS NOT NULL GROUP BY d, segment, genre),
best AS (SELECT d, segment, string_agg(genre, ',' ORDER BY rank) AS genres FROM ranked WHERE rank <= 5 GROUP BY d, segment),
bad AS (
  SELECT d, (SELECT count(*) FROM r WHERE r.d = dates.d AND rating IS NULL) AS n_ratings,
         (SELECT count(*) FROM u WHERE age IS NULL OR age >= 18 AND code IS NULL) AS n_users FROM dates),
reports AS (
  SELECT d, 'most_rated' AS report, 0 AS n_bad,
         (SELECT list(movie_id || chr(9) || coalesce(title, 'null') || '::' || n ORDER BY n DESC, movie_id) FROM most WHERE most.d = bad.d) AS lines FROM bad
  UNION ALL
  SELECT d, 'top_rated', n_ratings, (SELECT list(movie_id || chr(9) || mean ORDER BY mean DESC, movie_id) FROM top WHERE top.d = bad.d) FROM bad
  UNION ALL
  SELECT d, 'genres', n_ratings + n_users, (SELECT list(segment || '::' || genres ORDER BY segment) FROM best WHERE best.d = bad.d) FROM bad)
SELECT CAST(d AS DATE) AS drop_date, report, n_bad = 0 AS strict_ok, CAST(n_bad AS BIGINT) AS n_bad_lines, coalesce(lines, []) AS lines FROM reports
