WITH stats AS (
  SELECT movie_id, COUNT(*) AS n, SUM(rating) / COUNT(*) AS a
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY movie_id HAVING COUNT(*) >= 40),
g AS (
  SELECT DISTINCT movie_id, trim(x) AS genre
  FROM (SELECT movie_id, UNNEST(string_split(genres, '|')) AS x FROM movies)
  WHERE trim(x) <> ''),
r AS (
  SELECT g.genre, s.movie_id, s.a, s.n,
         ROW_NUMBER() OVER (PARTITION BY g.genre ORDER BY s.a DESC, s.movie_id) AS rnk
  FROM stats s JOIN g ON s.movie_id = g.movie_id)
SELECT genre, CAST(rnk AS INTEGER) AS rank, movie_id, a AS avg_rating, n AS n_ratings FROM r WHERE rnk <= 10
