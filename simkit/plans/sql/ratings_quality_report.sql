-- ratings_quality_report: DuckDB reference over the tables as views.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE item_id IS NULL) AS null_item,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND (rating < 0.5 OR rating > 5 OR floor(rating * 2) <> rating * 2)) AS out_of_range,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings)) AS exact_repeats,
       count(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM movies)) AS orphan_item
FROM ratings
