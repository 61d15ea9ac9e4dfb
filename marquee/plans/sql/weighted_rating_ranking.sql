WITH r AS (SELECT movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
c AS (SELECT SUM(rating) / COUNT(*) AS c FROM r),
s AS (SELECT movie_id, COUNT(*) AS v, SUM(rating) / COUNT(*) AS a FROM r GROUP BY movie_id),
t AS (SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id)
SELECT s.movie_id, t.title, s.v AS n_ratings, s.a AS avg_rating, (s.v * s.a + 40 * c.c) / (s.v + 40) AS score
FROM s CROSS JOIN c LEFT JOIN t ON s.movie_id = t.movie_id
ORDER BY score DESC, s.movie_id
LIMIT 20
