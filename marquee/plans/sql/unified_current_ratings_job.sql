WITH drops AS ({{scan_rating_lines}}),
events AS (SELECT * FROM rating_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1),
entries AS (
  SELECT user_id, movie_id, rating, ts, ts::HUGEINT * 1000000 AS us, 0 AS place, 'table' AS source, NULL AS event_id, false AS withdrawn
  FROM ratings WHERE movie_id IS NOT NULL
  UNION ALL
  SELECT user_id, movie_id, rating, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT), epoch_us(event_time), 1, 'events', event_id, action = 'delete' FROM events
  UNION ALL
  SELECT user_id, movie_id, rating, ts, ts::HUGEINT * 1000000, 2, 'drops', NULL, false FROM drops),
best AS (
  SELECT * FROM entries
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY us DESC NULLS LAST, place DESC, event_id DESC NULLS LAST, rating DESC NULLS LAST) = 1)
SELECT user_id, movie_id, rating, ts, source FROM best WHERE NOT withdrawn
