-- pair_cells_latest: DuckDB reference over the tables as views.
WITH latest AS (
  SELECT row_key, arg_max(cell, version) AS cell, max(version) AS version FROM pair_cells GROUP BY row_key
)
SELECT row_key, cell, version FROM latest
