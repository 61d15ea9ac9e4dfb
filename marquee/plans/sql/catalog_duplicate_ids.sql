SELECT movie_id, COUNT(*) AS n_rows, COUNT(DISTINCT (title, genres)) AS n_versions,
       list_sort(list_distinct(list(title))) AS titles
FROM movies GROUP BY movie_id HAVING COUNT(*) >= 2
