WITH d AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn FROM rating_events)
  WHERE rn = 1),
c AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, movie_id, COUNT(DISTINCT user_id) AS n
  FROM d WHERE action = 'rate' AND user_id <> 1 GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY n DESC, movie_id) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, movie_id, n AS n_users FROM r WHERE rk <= 10
