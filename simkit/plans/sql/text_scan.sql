-- text_scan: DuckDB reference over the tables as views.
SELECT regexp_replace(value, '\r$', '') AS value FROM text_lines WHERE value IS NOT NULL
