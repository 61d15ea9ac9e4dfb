SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, COUNT(DISTINCT user_id) AS n_users, COUNT(*) AS n_ratings
FROM ratings WHERE ts IS NOT NULL AND ts <> 0 GROUP BY 1
