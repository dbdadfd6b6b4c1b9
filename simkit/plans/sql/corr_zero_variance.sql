-- corr_zero_variance: DuckDB reference over the tables as views.
WITH r AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
),
co AS (
  SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id
),
m AS (
  SELECT item_a, item_b, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
         sum(x * x) AS sum_xx, sum(y * y) AS sum_yy, sum(x * y) AS sum_xy
  FROM co GROUP BY item_a, item_b
)
SELECT item_a, item_b, n, 0.0 AS corr FROM m
WHERE n >= 10 AND (n * sum_xx - sum_x * sum_x <= 0 OR n * sum_yy - sum_y * sum_y <= 0)
