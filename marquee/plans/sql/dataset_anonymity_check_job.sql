WITH dataset AS ({{publish_dataset_job}}),
p AS (
  SELECT f[2] AS gender, f[3] AS age, f[4] AS occupation_code, lower(trim(f[5])) AS zip
  FROM (SELECT string_split(line, '::') AS f FROM dataset WHERE file = 'users.dat')),
choices AS (SELECT c, [x FOR x IN [CASE WHEN c & 1 > 0 THEN 'gender' END, CASE WHEN c & 2 > 0 THEN 'age' END,
                                   CASE WHEN c & 4 > 0 THEN 'occupation_code' END, CASE WHEN c & 8 > 0 THEN 'zip' END] IF x IS NOT NULL] AS names
            FROM range(1, 16) t(c)),
g AS (
  SELECT c, COUNT(*) AS n FROM p, choices
  GROUP BY c, CASE WHEN c & 1 > 0 THEN gender END, CASE WHEN c & 2 > 0 THEN age END,
           CASE WHEN c & 4 > 0 THEN occupation_code END, CASE WHEN c & 8 > 0 THEN zip END)
SELECT array_to_string(names, ',') AS fields, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS n_accounts, COUNT(n) AS n_groups,
       COUNT(*) FILTER (WHERE n = 1) AS n_unique, CAST(COALESCE(SUM(n) FILTER (WHERE n < 5), 0) AS BIGINT) AS n_under_5,
       MIN(n) AS smallest_group
FROM choices LEFT JOIN g USING (c) GROUP BY c, names
