-- neighbor_stability: DuckDB reference over the tables as views.
WITH r AS (
  SELECT * FROM rating_deliveries
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
),
co AS (
  SELECT greatest(a.delivery, b.delivery) AS since, a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id
),
m AS (
  SELECT d.delivery, item_a, item_b, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
         sum(x * x) AS sum_xx, sum(y * y) AS sum_yy, sum(x * y) AS sum_xy
  FROM (SELECT DISTINCT delivery FROM rating_deliveries) d JOIN co ON co.since <= d.delivery
  GROUP BY d.delivery, item_a, item_b
),
raw AS (
  SELECT *,
         CASE WHEN sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)) = 0
              THEN 0.0
              ELSE (n * sum_xy - sum_x * sum_y)
                   / (sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)))
         END AS r
  FROM m WHERE n >= 11
), c AS (
  SELECT *, CASE WHEN abs(r) <= 0.0005 THEN 0.0 ELSE CAST(printf('%.3f', r) AS DOUBLE) END + 0.0 AS corr
  FROM raw
),
top AS (
  SELECT delivery, item_a AS item_id, item_b AS neighbor_id, corr FROM c
  QUALIFY row_number() OVER (PARTITION BY delivery, item_a ORDER BY corr DESC, item_b) = 1
),
steps AS (
  SELECT item_id, neighbor_id <> lag(neighbor_id) OVER (PARTITION BY item_id ORDER BY delivery) AS moved FROM top
)
SELECT item_id, count(*) AS versions, count(*) FILTER (WHERE moved) AS changes FROM steps GROUP BY item_id
