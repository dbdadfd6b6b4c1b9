"""Store an index of words, and look words up in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simkit.operators import text


def build(lines: DataFrame, path: str) -> DataFrame:
    """Write the index of ``path, line_no, value`` rows to a new folder and read it back.

    Each file holds one range of words in order, so its statistics tell a
    look-up whether to read it.
    """
    index = text.word_index(lines)
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files and lines with a word; reads only the parts of the index that can hold it."""
    return spark.read.parquet(path).where(F.col("word") == F.lit(word))
