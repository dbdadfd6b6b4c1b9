-- distinctive_words: DuckDB reference over the tables as views.
WITH t AS (
  SELECT path, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines
), c AS (
  SELECT path, word, count(*) AS n FROM t GROUP BY path, word
), f AS (
  SELECT word, count(*) AS f FROM c GROUP BY word
), s AS (
  SELECT path, word, n, n * ln((SELECT count(DISTINCT path) FROM c) / f) AS score FROM c JOIN f USING (word)
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank, word, n, score
FROM s WHERE score > 0
QUALIFY rank <= 10
