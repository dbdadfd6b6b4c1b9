"""The document operators as queries over a folder of Parquet tables.

Each takes ``(spark, data_dir)``, runs an operator over its whole table with
production settings, and returns one row per document, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simkit.llm import (
    decontamination, embedding_dedup, language_model, licenses, line_dedup, line_labels, mixing, packing, quality_model, simhash, token_files,
)
from simkit.llm.tokens import read_tokenizer
from simkit.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into binary token files and read back where each one lies."""
    folder = scratch_path(spark, "token-files")
    token_files.write(_table(spark, data_dir, "documents"), folder, read_tokenizer())
    return token_files.read(spark, folder)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group that it is a near copy in."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return licenses.scan(_table(spark, data_dir, "documents"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model that never learns from a tenth of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that every document loses because others repeat them, and a digest of the text it keeps."""
    kept = line_dedup.keep_bitmaps(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(line_dedup.kept_text().cast("binary"), 256).alias("kept_sha256"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in windows of 4096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), read_tokenizer()).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 takes of each document: 150% of all words, at most two epochs."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never sees the labels of a fifth of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    weights = quality_model.fit(docs, labels.where(~held_out))
    scored = quality_model.score(docs.select("doc_id", "text"), weights, keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, content share and the decision to keep each document, by labelling its lines."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = line_labels.fit_from(docs, labels)
    return line_labels.label_documents(docs.select("doc_id", "text"), model, keep=["doc_id"])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, and the items they come from."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    found = decontamination.find_passages(docs.select("doc_id", "text"), benchmark, keep=["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
