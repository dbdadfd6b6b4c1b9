-- top_words: DuckDB reference over the tables as views.
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM (
  SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY word
) ORDER BY n DESC, word LIMIT 100
