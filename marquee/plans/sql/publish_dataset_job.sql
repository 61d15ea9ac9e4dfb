WITH names AS (
  SELECT UNNEST(['Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Fantasy',
                 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western']) AS name),
versions AS (SELECT ROW_NUMBER() OVER () AS v, * FROM movies WHERE genres IS NOT NULL),
pieces AS (SELECT v, UNNEST(string_split(genres, '|')) AS piece, UNNEST(range(len(string_split(genres, '|')))) AS place FROM versions),
known AS (SELECT v, name, min(place) AS place FROM pieces JOIN names ON lower(trim(piece)) = lower(name) GROUP BY v, name),
m AS (
  SELECT movie_id, title, string_agg(name, '|' ORDER BY place) AS genres FROM versions JOIN known USING (v)
  WHERE title NOT LIKE '%::%' AND title NOT LIKE '%:' GROUP BY v, movie_id, title),
m1 AS (SELECT * FROM m QUALIFY ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC) = 1),
u AS (
  SELECT * FROM users
  WHERE gender IN ('M', 'F') AND age IN (1, 18, 25, 35, 45, 50, 56) AND occupation_code BETWEEN 0 AND 20
    AND zip <> '' AND zip NOT LIKE '%::%'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY gender DESC, age DESC, occupation_code DESC, zip DESC) = 1),
cur AS ({{current_ratings}}),
r AS (
  SELECT user_id, movie_id, CAST(rating AS INTEGER) AS rating, ts FROM cur
  WHERE rating IN (1, 2, 3, 4, 5) AND ts <> 0 AND user_id IN (SELECT user_id FROM u) AND movie_id IN (SELECT movie_id FROM m1)
  QUALIFY count(*) OVER (PARTITION BY user_id) >= 20),
n AS (SELECT user_id, ROW_NUMBER() OVER (ORDER BY user_id) AS number FROM (SELECT DISTINCT user_id FROM r))
SELECT 'ratings.dat' AS file, concat_ws('::', number, movie_id, rating, ts) AS line FROM r JOIN n USING (user_id)
UNION ALL SELECT 'users.dat', concat_ws('::', number, gender, age, occupation_code, zip) FROM u JOIN n USING (user_id)
UNION ALL SELECT 'movies.dat', concat_ws('::', movie_id, title, genres) FROM m1
