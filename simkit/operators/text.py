"""Tokens and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simkit.functions.tokens import tokens


def tokenize(lines: DataFrame, text_col: str = "value", keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``*keys, pos, word`` with ``pos`` the 0-based index in its line."""
    return lines.select(*keys, F.posexplode(tokens(F.col(text_col))).alias("pos", "word")).select(
        *keys, F.col("pos").cast("int").alias("pos"), "word"
    )


def words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Just the tokens, one per row: ``word``."""
    return lines.select(F.explode(tokens(F.col(text_col))).alias("word"))


def word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences per distinct token: ``word, n``. Counts combine map-side."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words: ``rank, word, n``, ties by word in code-point order.

    Spark compares strings by UTF-8 bytes, which orders them by code point.
    The global top-k keeps only k rows per partition before the final merge.
    """
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n")


def distinctive_words(lines: DataFrame, text_col: str = "value", file_col: str = "path", k: int = 10) -> DataFrame:
    """The k words that set each file apart: ``<file_col>, rank, word, n, score``.

    ``score`` is the word's count in the file times ln(files / files with the
    word). Words of every file are left out; ties go to the word that sorts first.
    """
    counts = tokenize(lines, text_col, (file_col,)).groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("n"))
    files = counts.agg(F.countDistinct(file_col)).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("f")).where(F.col("f") < files)
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.ln(files / F.col("f")))
    # Sums of logarithms that are equal on paper may differ in the last digits.
    order = Window.partitionBy(file_col).orderBy(F.round("score", 9).desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(file_col, "rank", "word", "n", "score")


def word_index(lines: DataFrame) -> DataFrame:
    """Where every word occurs: ``word, path, n, lines``, one row per word and file.

    ``lines`` are the numbers of the lines with the word, ascending, and ``n``
    counts all its occurrences in the file. Occurrences are first summed per line.
    """
    per_line = tokenize(lines, "value", ("path", "line_no")).groupBy("word", "path", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", "path").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("lines"))
