WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
  FROM ratings WHERE ts IS NOT NULL AND ts <> 0),
f AS (SELECT user_id, month, MIN(month) OVER (PARTITION BY user_id) AS cohort_month FROM m),
a AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, COUNT(*) AS n_active
  FROM f GROUP BY 1, 2),
s AS (SELECT *, MAX(CASE WHEN months_since = 0 THEN n_active END) OVER (PARTITION BY cohort_month) AS cohort_size
      FROM a)
SELECT cohort_month, months_since, n_active, cohort_size, n_active::DOUBLE / cohort_size AS retention FROM s
