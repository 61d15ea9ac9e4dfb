WITH l AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '(^|/)(ratings|users|movies)-[^/]*\.dat$', 2) AS kind,
         regexp_replace(line, '(^|[^:])(::)+$', '\1') AS stripped
  FROM dat_lines),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, '::') END AS f FROM l),
r AS (SELECT CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS movie_id FROM f WHERE kind = 'ratings' AND len(f) = 4),
m AS (SELECT CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS movie_id, f[2] AS title FROM f WHERE kind = 'movies' AND len(f) = 3),
counts AS (SELECT movie_id, COUNT(*) AS n FROM r WHERE movie_id IS NOT NULL GROUP BY movie_id),
titles AS (SELECT movie_id, MAX(title) AS title FROM m WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, titles.title, COALESCE(counts.n, 0) AS n_ratings
FROM counts FULL JOIN titles USING (movie_id)
ORDER BY n_ratings DESC, movie_id
LIMIT 10
