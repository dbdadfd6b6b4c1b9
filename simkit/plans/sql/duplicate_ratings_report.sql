-- duplicate_ratings_report: DuckDB reference over the tables as views.
SELECT user_id, item_id, count(*) AS rows,
       count(*) - count(DISTINCT (rating, ts)) AS exact_repeats,
       count(DISTINCT rating) AS distinct_ratings, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE item_id IS NOT NULL GROUP BY user_id, item_id HAVING count(*) >= 2
