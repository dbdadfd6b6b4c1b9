-- ratings_scan: DuckDB reference over the tables as views.
WITH lenient AS (
  SELECT CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(p[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p[3] AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS ts
  FROM (SELECT string_split(line, chr(9)) AS p FROM rating_lines WHERE line <> '')
)
SELECT user_id, item_id, rating, ts FROM lenient
