WITH counts AS (
  SELECT CAST(date_trunc('week', to_timestamp(ts) AT TIME ZONE 'UTC') AS DATE) AS week, movie_id, COUNT(*) AS n_ratings
  FROM ratings WHERE movie_id IS NOT NULL AND ts <> 0 GROUP BY ALL),
charts AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY week ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank
  FROM counts QUALIFY rank <= 10),
titles AS (SELECT movie_id, MAX(title) AS title FROM movies GROUP BY movie_id)
SELECT c.week, c.rank, c.movie_id, title, c.n_ratings,
       (SELECT p.rank FROM charts p WHERE p.movie_id = c.movie_id AND p.week = c.week - 7) AS previous_rank,
       (SELECT COUNT(*) FROM charts p WHERE p.movie_id = c.movie_id AND p.week <= c.week) AS weeks_on_chart,
       (SELECT MIN(p.rank) FROM charts p WHERE p.movie_id = c.movie_id AND p.week <= c.week) AS best_rank
FROM charts c LEFT JOIN titles USING (movie_id)
