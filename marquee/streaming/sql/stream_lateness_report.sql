WITH e AS (
  SELECT *, epoch_us(ingest_time) - epoch_us(event_time) AS delay,
         MIN(ingest_time) OVER (PARTITION BY event_id) AS first_seen
  FROM rating_events)
SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS day,
       CASE WHEN delay < 0 THEN 'early' WHEN delay < 60000000 THEN '<1m' WHEN delay < 3600000000 THEN '1m-1h'
            WHEN delay < 86400000000 THEN '1h-1d' ELSE '>=1d' END AS bucket,
       COUNT(*) AS n_events, COUNT(*) FILTER (WHERE ingest_time > first_seen) AS n_redelivered
FROM e GROUP BY 1, 2
