WITH cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM ratings WHERE movie_id IS NOT NULL)
  WHERE rn = 1 AND rating IN (1, 2, 3, 4, 5)),
m AS (SELECT movie_id, COUNT(*) AS n, SUM(rating) AS s FROM cur GROUP BY movie_id)
SELECT c.user_id, COUNT(*) AS n_ratings, AVG(c.rating) AS avg_rating,
       AVG(c.rating - (m.s - c.rating) / (m.n - 1)) AS bias
FROM cur c JOIN m ON c.movie_id = m.movie_id
WHERE m.n > 1
GROUP BY c.user_id
