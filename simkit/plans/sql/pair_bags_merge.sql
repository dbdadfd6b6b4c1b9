-- pair_bags_merge: DuckDB reference over the tables as views.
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
r AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
),
co AS (
  SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id
)
SELECT item_a, item_b, count(*) AS n,
       list(struct_pack(rating_a := x, rating_b := y) ORDER BY x, y) AS ratings
FROM (SELECT item_a, item_b, x, y FROM entries UNION ALL SELECT item_a, item_b, x, y FROM co)
GROUP BY item_a, item_b
