WITH cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM ratings WHERE movie_id IS NOT NULL)
  WHERE rn = 1 AND rating IN (1, 2, 3, 4, 5))
SELECT user_id, movie_id, rating, AVG(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - AVG(rating) OVER (PARTITION BY user_id) AS centered
FROM cur
