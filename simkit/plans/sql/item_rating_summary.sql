-- item_rating_summary: DuckDB reference over the tables as views.
WITH r AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
),
per AS (
  SELECT item_id, count(*) AS rows, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating FROM r GROUP BY item_id
)
SELECT m.item_id, m.title, coalesce(p.rows, 0) AS rows, coalesce(p.raters, 0) AS raters, p.mean_rating
FROM movies m LEFT JOIN per p ON m.item_id = p.item_id
