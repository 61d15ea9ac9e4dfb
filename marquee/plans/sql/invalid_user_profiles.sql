WITH d AS (SELECT DISTINCT user_id, gender, age, occupation_code, zip FROM users),
v AS (SELECT *, COUNT(*) OVER (PARTITION BY user_id) AS nv FROM d),
p AS (
  SELECT user_id, gender, age, occupation_code, zip,
         list_filter([CASE WHEN gender IN ('M', 'F') THEN NULL ELSE 'gender' END,
                      CASE WHEN age IN (1, 18, 25, 35, 45, 50, 56) THEN NULL ELSE 'age' END,
                      CASE WHEN occupation_code BETWEEN 0 AND 20 THEN NULL ELSE 'occupation' END,
                      CASE WHEN regexp_full_match(zip, '[0-9]{5}(-[0-9]{4})?') THEN NULL ELSE 'zip' END,
                      CASE WHEN nv > 1 THEN 'conflicting_rows' END], lambda x: x IS NOT NULL) AS problems
  FROM v)
SELECT * FROM p WHERE len(problems) > 0
