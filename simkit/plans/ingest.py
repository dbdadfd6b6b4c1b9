"""Queries over the raw upload lines of ``rating_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from simkit.jobs.ingest import validate_and_route
from simkit.jobs.most_similar import best_neighbors
from simkit.session import scratch_path
from simkit.sources import rating_lines, tables
from simkit.sources.text import publish


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "rating_lines", "file", "line_no", "line")


def ratings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient typed parse of every non-empty line: bad or missing fields become null."""
    return rating_lines.parse_lenient(_lines(spark, data_dir))


def rating_lines_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and typed fields of every line; valid rows stored, invalid ones quarantined."""
    root = scratch_path(spark, "ingest")
    return validate_and_route(_lines(spark, data_dir), f"{root}/ratings", f"{root}/quarantine")


def ratings_ingest_and_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and quarantine the lines, then best neighbours at support 10 from the valid ones."""
    root = scratch_path(spark, "ingest")
    validate_and_route(_lines(spark, data_dir), f"{root}/ratings", f"{root}/quarantine")
    publish(best_neighbors(spark.read.parquet(f"{root}/ratings")), f"{root}/result", "parquet")
    return spark.read.parquet(f"{root}/result")
