WITH history AS ({{user_profile_history_job}}),
stats AS ({{segment_genre_stats}}),
supported AS (SELECT * FROM ({{movies_with_min_support}}) WHERE title IS NOT NULL),
pieces AS (SELECT DISTINCT movie_id, genre FROM ({{movie_genres_exploded}})),
a AS (
  SELECT h.user_id, occupation,
         CASE WHEN age BETWEEN 18 AND 35 THEN '18-35' WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age >= 51 THEN '50+' END AS age_band
  FROM history h LEFT JOIN occupations USING (occupation_code)
  WHERE valid_to IS NULL AND h.user_id NOT IN (SELECT user_id FROM ratings)),
liked AS (
  SELECT occupation, age_band, genre, ROW_NUMBER() OVER (PARTITION BY occupation, age_band ORDER BY avg_rating DESC, genre) AS place
  FROM stats
  WHERE genre IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Fantasy',
                  'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western')
  QUALIFY place <= 5),
wanted AS (SELECT a.user_id, genre, place FROM a JOIN liked l ON a.occupation IS NOT DISTINCT FROM l.occupation AND a.age_band = l.age_band),
candidates AS (
  SELECT user_id, movie_id, arg_min(genre, place) AS genre FROM wanted JOIN pieces USING (genre) GROUP BY user_id, movie_id
  UNION ALL
  SELECT user_id, movie_id, NULL FROM a, supported WHERE user_id NOT IN (SELECT user_id FROM wanted))
SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, avg_rating, genre
FROM candidates JOIN supported USING (movie_id) QUALIFY rank <= 10
