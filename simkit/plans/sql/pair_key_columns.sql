-- pair_key_columns: DuckDB reference over the tables as views.
SELECT row_key, item_a, item_b, CAST(item_a AS VARCHAR) || ',' || CAST(item_b AS VARCHAR) AS pair_key FROM (
  SELECT DISTINCT row_key,
         CAST(regexp_extract(row_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 1) AS BIGINT) AS item_a,
         CAST(regexp_extract(row_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 2) AS BIGINT) AS item_b
  FROM pair_cells
)
