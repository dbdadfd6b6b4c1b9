-- tokenize: DuckDB reference over the tables as views.
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT path, line_no, unnest(toks) AS word, unnest(range(len(toks))) AS pos
  FROM (SELECT path, line_no, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM text_lines)
)
