"""Make packed training windows from raw documents.

Bad documents go, then lines that many documents repeat, then near copies. What
is left is mixed by source and packed. Every stage is written to the shared
scratch folder before the next one reads it, so a stopped run loses one stage at
most, and each stage counts over all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simkit.llm import line_dedup, line_labels, mixing, packing, simhash
from simkit.llm.common import WORD, stored
from simkit.llm.tokens import read_tokenizer

#: Words of the shortest document worth keeping.
LEAST_WORDS = 50


def keep_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Only documents that mostly hold content lines and pass the basic rules."""
    model = line_labels.fit_from(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return line_labels.label_documents(docs, model).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that a later document repeats.

    A copy of a later document may be left with a few short lines. Those that
    lost lines and now have fewer than 50 words go, as the basic rules ask for.
    """
    kept = line_dedup.keep_bitmaps(docs).withColumn("text", line_dedup.kept_text())
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    kept = kept.where((F.col("n_dropped") == 0) | (words >= LEAST_WORDS))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; rows without an id stay."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.repeated(mixing.mix(docs)).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in windows, beside similar documents."""
    return packing.pack(docs, read_tokenizer())


STAGES = [
    ("quality rules", keep_content),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents`` in a folder of Parquet tables; the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
