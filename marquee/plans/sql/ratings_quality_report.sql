WITH t AS (SELECT COUNT(*) AS total FROM ratings),
rules AS (
  SELECT 'null_rating' AS rule, COUNT(*) FILTER (WHERE rating IS NULL) AS n_rows FROM ratings
  UNION ALL
  SELECT 'rating_out_of_range', COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)) FROM ratings
  UNION ALL
  SELECT 'null_ts', COUNT(*) FILTER (WHERE ts IS NULL) FROM ratings
  UNION ALL
  SELECT 'ts_out_of_span', COUNT(*) FILTER (WHERE ts IS NOT NULL AND (ts < 946684800 OR ts > 1262303999)) FROM ratings
  UNION ALL
  SELECT 'null_movie_id', COUNT(*) FILTER (WHERE movie_id IS NULL) FROM ratings
  UNION ALL
  SELECT 'unknown_user', COUNT(*) FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
  UNION ALL
  SELECT 'uncatalogued_movie', COUNT(*) FROM ratings r
  WHERE r.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
  UNION ALL
  SELECT 'repeated_row', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings))
  FROM ratings)
SELECT rule, n_rows, n_rows / total AS share FROM rules, t
