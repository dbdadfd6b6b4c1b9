-- ratings_ingest_and_similarity: DuckDB reference over the tables as views.
WITH f AS (
  SELECT file, line_no, line, string_split(line, chr(9)) AS p FROM rating_lines
), v AS (
  SELECT file, line_no, line,
         len(p) >= 3 AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
           AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
           AND regexp_full_match(p[3], '[0-9]+(\.[0-9]+)?') AS ok,
         p
  FROM f
),
r AS (
  SELECT CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS item_id, CAST(p[3] AS DOUBLE) AS rating FROM v WHERE ok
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
)
SELECT item_id, neighbor_id, corr FROM best
