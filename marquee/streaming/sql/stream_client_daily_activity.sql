WITH d AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time) AS rn FROM rating_events)
  WHERE rn = 1)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, client,
       COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE action = 'rate') AS n_rates,
       COUNT(*) FILTER (WHERE action = 'delete') AS n_deletes,
       COUNT(DISTINCT user_id) AS n_users,
       AVG(CASE WHEN action = 'rate' THEN rating END) AS avg_rating
FROM d GROUP BY 1, 2
