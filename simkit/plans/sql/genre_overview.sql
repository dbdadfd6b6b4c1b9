-- genre_overview: DuckDB reference over the tables as views.
WITH r AS (
  SELECT user_id, item_id, rating, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
), g AS (
  SELECT DISTINCT item_id, unnest(genres) AS genre FROM movies
), named AS (
  SELECT r.*, coalesce(genre, 'unknown') AS genre FROM r LEFT JOIN (FROM g WHERE genre IS NOT NULL) g USING (item_id)
)
SELECT genre, year, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating
FROM named GROUP BY GROUPING SETS ((genre, year), (genre))
UNION ALL
SELECT NULL, year, count(*), count(DISTINCT user_id), avg(rating) FROM r GROUP BY year
UNION ALL
SELECT NULL, NULL, count(*), count(DISTINCT user_id), avg(rating) FROM r HAVING count(*) > 0
