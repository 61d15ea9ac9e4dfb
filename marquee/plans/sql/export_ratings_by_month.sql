SELECT user_id, movie_id, rating, ts,
       CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(ts * 1000000)) AS INTEGER) AS month
FROM ratings
