WITH c AS (SELECT occupation, age_band, genre, count(*) AS n FROM ({{segment_genre_ratings}}) GROUP BY ALL),
t AS (
  SELECT *, sum(n) OVER (PARTITION BY occupation, age_band) AS segment_n, sum(n) OVER (PARTITION BY genre) AS genre_n, sum(n) OVER () AS all_n FROM c)
SELECT occupation, age_band,
       CAST(ROW_NUMBER() OVER (PARTITION BY occupation, age_band ORDER BY n::DOUBLE / genre_n DESC, genre) AS INTEGER) AS rank,
       genre, n AS n_ratings, n::DOUBLE / segment_n AS share, genre_n::DOUBLE / all_n AS overall_share, (n::DOUBLE / segment_n) / (genre_n::DOUBLE / all_n) AS lift
FROM t WHERE n * all_n > segment_n * genre_n
