SELECT user_id, movie_id, rating, ts, n_versions
FROM (SELECT *,
             ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST) AS rn,
             COUNT(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
      FROM ratings WHERE movie_id IS NOT NULL)
WHERE rn = 1
