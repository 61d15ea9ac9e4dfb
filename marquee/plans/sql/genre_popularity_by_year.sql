WITH g AS (
  SELECT DISTINCT movie_id, trim(x) AS genre
  FROM (SELECT movie_id, UNNEST(string_split(genres, '|')) AS x FROM movies)
  WHERE trim(x) <> ''),
r AS (
  SELECT movie_id, rating, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND ts <> 0)
SELECT year, genre, COUNT(*) AS n_ratings, SUM(rating) / COUNT(*) AS avg_rating
FROM r JOIN g ON r.movie_id = g.movie_id GROUP BY year, genre
