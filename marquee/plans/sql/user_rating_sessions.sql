WITH r AS (
  SELECT user_id, ts, movie_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS k
  FROM ratings WHERE ts IS NOT NULL AND ts <> 0),
f AS (SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY k) > 1800 THEN 1 ELSE 0 END AS st FROM r),
s AS (SELECT *, SUM(st) OVER (PARTITION BY user_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS n_ratings,
       COUNT(DISTINCT movie_id) AS n_movies
FROM s GROUP BY user_id, sid
