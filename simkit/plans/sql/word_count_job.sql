-- word_count_job: DuckDB reference over the tables as views.
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY word
