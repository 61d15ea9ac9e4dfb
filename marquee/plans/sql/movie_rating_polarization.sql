WITH s AS (
  SELECT movie_id, COUNT(*) AS n, AVG(rating) AS a, STDDEV_SAMP(rating) AS sd,
         COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 2) AS lo,
         COUNT(*) FILTER (WHERE rating BETWEEN 4 AND 5) AS hi
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY movie_id HAVING COUNT(*) >= 40)
SELECT movie_id, n AS n_ratings, a AS avg_rating, sd AS stddev_rating,
       lo::DOUBLE / n AS share_low, hi::DOUBLE / n AS share_high,
       2 * LEAST(lo::DOUBLE / n, hi::DOUBLE / n) AS polarization
FROM s
