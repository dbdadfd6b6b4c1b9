-- ratings_project: DuckDB reference over the tables as views.
SELECT user_id, item_id, rating FROM ratings
