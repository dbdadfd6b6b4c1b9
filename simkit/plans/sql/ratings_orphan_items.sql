-- ratings_orphan_items: DuckDB reference over the tables as views.
SELECT item_id, count(*) AS rows, count(DISTINCT user_id) AS users
FROM ratings WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM movies)
GROUP BY item_id
