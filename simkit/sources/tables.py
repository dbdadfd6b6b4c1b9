"""Typed Parquet tables of a data folder.

A data folder holds one Parquet table per name (``ratings``, ``rating_lines``,
``movies``, ``pair_cells``, ``top_cells``, ``text_lines``). Readers select only
the columns a job needs, so the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, item_id, rating`` of the ratings table; ``ts`` is never needed for pairing."""
    return read_table(spark, data_dir, "ratings", "user_id", "item_id", "rating")
