"""Command-line jobs end to end, and exact round trips of the text formats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from simkit.jobs import ingest
from simkit.plans import storage
from support import data_dir


def test_ingest_job_cli(spark, scratch):
    lines = os.path.join(data_dir("sf0.001"), "rating_lines.parquet")
    root = f"{scratch}/ingest"
    ingest.main([lines, f"{root}/ratings", f"{root}/quarantine", "--result", f"{root}/result", "--partitions", "8"])
    valid = spark.read.parquet(f"{root}/ratings").count()
    bad = spark.read.parquet(f"{root}/quarantine").count()
    assert valid + bad == spark.read.parquet(lines).count()
    assert spark.read.parquet(f"{root}/result").count() > 0


def test_pair_keys_round_trip(spark):
    keys = storage.pair_key_columns(spark, data_dir("sf0.001"))
    back = keys.select(
        "item_a", "item_b",
        F.split("pair_key", ",").getItem(0).cast("long").alias("a"),
        F.split("pair_key", ",").getItem(1).cast("long").alias("b"),
    )
    assert back.where((F.col("a") != F.col("item_a")) | (F.col("b") != F.col("item_b"))).count() == 0
    assert keys.count() > 0
