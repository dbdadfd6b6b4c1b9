-- best_neighbor_clusters: DuckDB reference over the tables as views.
WITH RECURSIVE r AS (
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
),
raw AS (
  SELECT item_a, item_b, n,
         CASE WHEN sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)) = 0
              THEN 0.0
              ELSE (n * sum_xy - sum_x * sum_y)
                   / (sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)))
         END AS r
  FROM m WHERE n >= 10
), c AS (
  SELECT item_a, item_b, n, r,
         CASE WHEN abs(r) <= 0.0005 THEN 0.0 ELSE CAST(printf('%.3f', r) AS DOUBLE) END + 0.0 AS corr
  FROM raw
),
best AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, corr FROM c
  QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY corr DESC, item_b) = 1
),
edges AS (
  SELECT item_id AS s, neighbor_id AS d FROM best UNION SELECT neighbor_id, item_id FROM best
), reach(v, u) AS (
  SELECT s, s FROM edges
  UNION
  SELECT reach.v, edges.d FROM reach JOIN edges ON reach.u = edges.s
), comp AS (
  SELECT v AS item_id, min(u) AS cluster_id FROM reach GROUP BY v
)
SELECT item_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM comp
