WITH l AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '(^|/)(ratings|users|movies)-[^/]*\.dat$', 2) AS kind,
         regexp_replace(line, '(^|[^:])(::)+$', '\1') AS stripped
  FROM dat_lines),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, '::') END AS f FROM l),
c AS (
  SELECT file_name, line_no, line, kind,
         CASE WHEN len(f) <> CASE kind WHEN 'ratings' THEN 4 WHEN 'users' THEN 5 ELSE 3 END THEN 'field_count'
              WHEN kind = 'ratings' AND (CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END IS NULL
                                         OR TRY_CAST(trim(f[3]) AS DOUBLE) IS NULL OR CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS BIGINT) END IS NULL) THEN 'bad_number'
              WHEN kind = 'users' AND (CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END IS NULL
                                       OR CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END IS NULL) THEN 'bad_number'
              WHEN kind = 'movies' AND CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END IS NULL THEN 'bad_number'
         END AS reason
  FROM f WHERE kind <> '')
SELECT file_name, kind, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       COUNT(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
       COUNT(*) FILTER (WHERE reason = 'bad_number') AS n_bad_number
FROM c GROUP BY file_name, kind
