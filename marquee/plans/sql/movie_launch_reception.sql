WITH r AS (
  SELECT movie_id, rating, min(ts) OVER (PARTITION BY movie_id) AS first_ts, ts < min(ts) OVER (PARTITION BY movie_id) + 2592000 AS launch
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AND ts <> 0)
SELECT movie_id, (SELECT max(title) FROM movies m WHERE m.movie_id = r.movie_id) AS title, first_ts,
       count(*) FILTER (launch) AS n_launch, avg(rating) FILTER (launch) AS avg_launch,
       count(*) FILTER (NOT launch) AS n_later, avg(rating) FILTER (NOT launch) AS avg_later,
       avg(rating) FILTER (NOT launch) - avg(rating) FILTER (launch) AS change
FROM r GROUP BY movie_id, first_ts
