-- similar_to_title: DuckDB reference over the tables as views.
WITH r AS (
  SELECT user_id, title, rating FROM ratings JOIN movies USING (item_id)
  WHERE user_id IS NOT NULL AND rating IS NOT NULL
),
m AS (
  SELECT a.title, b.title AS neighbor_title, count(*) AS n, sum(a.rating) AS sum_x, sum(b.rating) AS sum_y,
         sum(a.rating * a.rating) AS sum_xx, sum(b.rating * b.rating) AS sum_yy, sum(a.rating * b.rating) AS sum_xy
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.title <> b.title
  WHERE a.title = (SELECT title FROM movies WHERE item_id = 50)
  GROUP BY a.title, b.title
),
raw AS (
  SELECT *,
         CASE WHEN sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)) = 0
              THEN 0.0
              ELSE (n * sum_xy - sum_x * sum_y)
                   / (sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)))
         END AS r
  FROM m WHERE n >= 10
), c AS (
  SELECT *, CASE WHEN abs(r) <= 0.0005 THEN 0.0 ELSE CAST(printf('%.3f', r) AS DOUBLE) END + 0.0 AS corr
  FROM raw
)
SELECT title, neighbor_title, corr, n FROM c
