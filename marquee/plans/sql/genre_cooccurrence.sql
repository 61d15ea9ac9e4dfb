WITH g AS (
  SELECT DISTINCT movie_id, trim(x) AS genre
  FROM (SELECT movie_id, UNNEST(string_split(genres, '|')) AS x FROM movies)
  WHERE trim(x) <> '')
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS n_movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
