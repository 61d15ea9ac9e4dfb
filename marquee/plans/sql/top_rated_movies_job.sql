WITH l AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '(^|/)(ratings|users|movies)-[^/]*\.dat$', 2) AS kind,
         regexp_replace(line, '(^|[^:])(::)+$', '\1') AS stripped
  FROM dat_lines),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, '::') END AS f FROM l),
r AS (SELECT CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS movie_id, TRY_CAST(trim(f[3]) AS DOUBLE) AS rating FROM f WHERE kind = 'ratings' AND len(f) = 4)
SELECT movie_id, SUM(rating) / COUNT(*) AS avg_rating
FROM r WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id HAVING COUNT(*) >= 40
ORDER BY avg_rating DESC, movie_id
LIMIT 20
