-- word_index: DuckDB reference over the tables as views.
SELECT word, path, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT path, line_no, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, path
