WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '(^|[^:])(::)+$', '\1') AS stripped
  FROM dat_lines WHERE regexp_matches(file_name, '(^|/)users-[^/]*\.dat$')),
f AS (SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, '::') END AS f FROM l),
p AS (
  SELECT file_name, line_no, f[2] AS gender, f[5] AS zip,
         CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS occupation_code,
         CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS stated
  FROM f WHERE len(f) = 5),
stated AS (
  SELECT user_id, gender, age, occupation_code, zip, NULL::DATE AS stated FROM users
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST,
                             occupation_code DESC NULLS LAST, zip DESC NULLS LAST) = 1
  UNION ALL
  (SELECT user_id, gender, age, occupation_code, zip, stated FROM p
   WHERE user_id IS NOT NULL AND age IS NOT NULL AND occupation_code IS NOT NULL
   QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, stated ORDER BY line_no DESC, file_name DESC) = 1)),
changed AS (
  SELECT * FROM stated
  WINDOW w AS (PARTITION BY user_id ORDER BY stated NULLS FIRST)
  QUALIFY ROW_NUMBER() OVER w = 1 OR gender IS DISTINCT FROM LAG(gender) OVER w OR age IS DISTINCT FROM LAG(age) OVER w
       OR occupation_code IS DISTINCT FROM LAG(occupation_code) OVER w OR zip IS DISTINCT FROM LAG(zip) OVER w)
SELECT user_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, gender, age, occupation_code, zip,
       stated AS valid_from, LEAD(stated) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY user_id ORDER BY stated NULLS FIRST)
