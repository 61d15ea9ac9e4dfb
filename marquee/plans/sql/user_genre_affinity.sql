WITH cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM ratings WHERE movie_id IS NOT NULL)
  WHERE rn = 1 AND rating IN (1, 2, 3, 4, 5)),
um AS (SELECT user_id, AVG(rating) AS user_mean FROM cur GROUP BY user_id),
g AS (
  SELECT DISTINCT movie_id, trim(x) AS genre
  FROM (SELECT movie_id, UNNEST(string_split(genres, '|')) AS x FROM movies)
  WHERE trim(x) <> '')
SELECT c.user_id, g.genre, COUNT(*) AS n_ratings, AVG(c.rating) AS avg_rating, um.user_mean,
       AVG(c.rating) - um.user_mean AS affinity
FROM cur c JOIN g ON c.movie_id = g.movie_id JOIN um ON c.user_id = um.user_id
GROUP BY c.user_id, g.genre, um.user_mean
