WITH l AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '(^|/)(ratings|users|movies)-[^/]*\.dat$', 2) AS kind,
         regexp_replace(line, '(^|[^:])(::)+$', '\1') AS stripped
  FROM dat_lines),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, '::') END AS f FROM l),
scanned AS (
  SELECT * FROM (
    SELECT file_name, line_no, CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id, CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS movie_id,
           TRY_CAST(trim(f[3]) AS DOUBLE) AS rating, CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS ts
    FROM f WHERE kind = 'ratings' AND len(f) = 4)
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL),
first AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id, ts ORDER BY file_name, line_no) AS rn FROM scanned)
  WHERE rn = 1)
SELECT user_id, movie_id, rating, ts FROM ratings
UNION ALL
SELECT n.user_id, n.movie_id, n.rating, n.ts FROM first n
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = n.user_id AND r.movie_id = n.movie_id AND r.ts = n.ts)
