-- dataset_counts: DuckDB reference over the tables as views.
SELECT 'users' AS entity, count(DISTINCT user_id) AS n FROM ratings
UNION ALL SELECT 'items', count(*) FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
