WITH m AS (
  SELECT movie_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, COUNT(*) AS n, SUM(rating) / COUNT(*) AS a
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND ts <> 0
  GROUP BY 1, 2)
SELECT movie_id, month, n AS n_ratings, a AS avg_rating,
       CAST(SUM(n) OVER (PARTITION BY movie_id ORDER BY month) AS BIGINT) AS cum_ratings
FROM m
