-- best_neighbor: DuckDB reference over the tables as views.
WITH latest AS (
  SELECT row_key, arg_max(cell, version) AS cell, max(version) AS version FROM pair_cells GROUP BY row_key
),
keyed AS (
  SELECT CAST(regexp_extract(row_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 1) AS BIGINT) AS item_a,
         CAST(regexp_extract(row_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 2) AS BIGINT) AS item_b,
         regexp_extract_all(cell, '\(([^(),]*),([^(),]*)\)', 1) AS xs,
         regexp_extract_all(cell, '\(([^(),]*),([^(),]*)\)', 2) AS ys
  FROM latest
), entries AS (
  SELECT item_a, item_b, CAST(trim(unnest(xs)) AS DOUBLE) AS x, CAST(trim(unnest(ys)) AS DOUBLE) AS y FROM keyed
),
sm AS (
  SELECT item_a, item_b, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
         sum(x * x) AS sum_xx, sum(y * y) AS sum_yy, sum(x * y) AS sum_xy
  FROM entries GROUP BY item_a, item_b
),
raw AS (
  SELECT item_a, item_b, n,
         CASE WHEN sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)) = 0
              THEN 0.0
              ELSE (n * sum_xy - sum_x * sum_y)
                   / (sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)))
         END AS r
  FROM sm WHERE n >= 11
), c AS (
  SELECT item_a, item_b, n, r,
         CASE WHEN abs(r) <= 0.0005 THEN 0.0 ELSE CAST(printf('%.3f', r) AS DOUBLE) END + 0.0 AS corr
  FROM raw
),
best AS (
  SELECT item_a AS item_id, item_b AS neighbor_id, corr FROM c
  QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY corr DESC, item_b) = 1
)
SELECT item_id, neighbor_id, corr FROM best
