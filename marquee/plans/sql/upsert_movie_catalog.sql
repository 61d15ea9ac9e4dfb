WITH l AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '(^|/)(ratings|users|movies)-[^/]*\.dat$', 2) AS kind,
         regexp_replace(line, '(^|[^:])(::)+$', '\1') AS stripped
  FROM dat_lines),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, '::') END AS f FROM l),
upd AS (
  SELECT * FROM (
    SELECT line_no, CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS movie_id, f[2] AS title, f[3] AS genres,
           regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 2) AS drop_date
    FROM f WHERE kind = 'movies' AND len(f) = 3)
  WHERE movie_id IS NOT NULL),
best_upd AS (
  SELECT movie_id, title, genres, drop_date AS source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY drop_date DESC, line_no DESC) AS rn FROM upd)
  WHERE rn = 1),
best_tab AS (
  SELECT movie_id, title, genres, 'table' AS source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC NULLS LAST) AS rn FROM movies)
  WHERE rn = 1)
SELECT * FROM best_upd
UNION ALL
SELECT * FROM best_tab WHERE movie_id NOT IN (SELECT movie_id FROM best_upd)
