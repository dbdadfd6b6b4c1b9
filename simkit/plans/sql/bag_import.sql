-- bag_import: DuckDB reference over the tables as views.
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
)
SELECT item_a, item_b, x AS rating_a, y AS rating_b FROM entries
