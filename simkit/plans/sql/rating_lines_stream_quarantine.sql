-- rating_lines_stream_quarantine: DuckDB reference over the tables as views.
WITH f AS (
  SELECT file, line_no, line, string_split(line, chr(9)) AS p FROM rating_lines
), v AS (
  SELECT file, line_no, line,
         len(p) >= 3 AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
           AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
           AND regexp_full_match(p[3], '[0-9]+(\.[0-9]+)?') AS ok,
         p
  FROM f
)
SELECT file, line_no, ok,
       CASE WHEN ok THEN CAST(p[1] AS BIGINT) END AS user_id,
       CASE WHEN ok THEN CAST(p[2] AS BIGINT) END AS item_id,
       CASE WHEN ok THEN CAST(p[3] AS DOUBLE) END AS rating,
       CASE WHEN ok AND regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS ts
FROM v
