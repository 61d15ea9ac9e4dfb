WITH l AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '(^|/)(ratings|users|movies)-[^/]*\.dat$', 2) AS kind,
         regexp_replace(line, '(^|[^:])(::)+$', '\1') AS stripped
  FROM dat_lines),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, '::') END AS f FROM l),
p AS (
  SELECT file_name, line_no, CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id, f[2] AS gender, CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS occupation_code, f[5] AS zip
  FROM f WHERE kind = 'users' AND len(f) = 5)
SELECT * FROM p WHERE user_id IS NOT NULL AND age IS NOT NULL AND occupation_code IS NOT NULL
