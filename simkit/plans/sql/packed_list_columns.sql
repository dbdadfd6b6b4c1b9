-- packed_list_columns: DuckDB reference over the tables as views.
WITH latest AS (
  SELECT row_key, arg_max(cell, version) AS cell, max(version) AS version FROM pair_cells GROUP BY row_key
),
keyed AS (
  SELECT CAST(regexp_extract(row_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 1) AS BIGINT) AS item_a,
         CAST(regexp_extract(row_key, '^\((-?[0-9]+),(-?[0-9]+)\)$', 2) AS BIGINT) AS item_b,
         list_transform(list_zip(regexp_extract_all(cell, '\(([^(),]*),([^(),]*)\)', 1),
                                 regexp_extract_all(cell, '\(([^(),]*),([^(),]*)\)', 2)),
                        lambda e: struct_pack(rating_a := CAST(trim(e[1]) AS DOUBLE), rating_b := CAST(trim(e[2]) AS DOUBLE))) AS ratings
  FROM latest
)
SELECT item_a, item_b, ratings,
       array_to_string(list_transform(ratings, lambda e: CASE WHEN e.rating_a = floor(e.rating_a) THEN CAST(CAST(e.rating_a AS BIGINT) AS VARCHAR) ELSE CAST(e.rating_a AS VARCHAR) END || ',' || CASE WHEN e.rating_b = floor(e.rating_b) THEN CAST(CAST(e.rating_b AS BIGINT) AS VARCHAR) ELSE CAST(e.rating_b AS VARCHAR) END), ',') AS packed
FROM keyed
