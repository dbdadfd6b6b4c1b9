"""Streaming word counts and streaming validation of rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simkit.operators.text import words
from simkit.sources.rating_lines import validate
from simkit.streaming import state

COUNTS_SCHEMA = "word string, n long"


def _merge_counts(batch: DataFrame, batch_id: int, root: str) -> None:
    """Upsert the batch's updated running counts into the versioned count table.

    Update mode delivers absolute counts, so applying a batch twice gives the
    same table; the batch id check skips the rewrite on replay as well.
    """
    spark = batch.sparkSession
    if state.already_done(spark, root, batch_id):
        # The tables have this batch, but Spark's own state must be committed for it too.
        batch.write.format("noop").mode("overwrite").save()
        return
    counts = state.read(spark, root, "counts")
    merged = counts.join(batch.select("word"), "word", "left_anti").unionByName(batch.select("word", "n"))
    state.commit(spark, root, batch_id, {"counts": merged})


def start_word_count(lines_stream: DataFrame, state_root: str, checkpoint: str, text_col: str = "value",
                     available_now: bool = True):
    """Running token counts of a stream of text lines.

    The aggregation's running counts live in Spark's state store under
    ``checkpoint``; each trigger's changed counts are upserted into the
    versioned table at ``state_root``. No watermark: late lines always count.
    """
    spark = lines_stream.sparkSession
    if state.latest(spark, state_root) is None:
        state.commit(spark, state_root, -1, {"counts": spark.createDataFrame([], COUNTS_SCHEMA)})
    counts = words(lines_stream, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _merge_counts(df, bid, state_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, state_root: str) -> DataFrame:
    return state.read(spark, state_root, "counts")


def start_line_quarantine(lines_stream: DataFrame, ratings_out: str, quarantine_out: str, checkpoint: str,
                          available_now: bool = True):
    """Route streamed rating lines: valid ones to a typed table, invalid ones to quarantine.

    Two file-sink queries over the same validated stream, each with its own
    checkpoint; Spark's file sink commits every batch atomically through its
    metadata log, so each input row lands exactly once even across restarts.
    Returns both ``StreamingQuery`` objects.
    """
    checked = validate(lines_stream)

    def sink(df: DataFrame, path: str, name: str):
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        return (w.trigger(availableNow=True) if available_now else w).start()

    valid = checked.where("ok").select("file", "line_no", "user_id", "item_id", "rating", "ts")
    invalid = checked.where(~F.col("ok")).select("file", "line_no", "line")
    return sink(valid, ratings_out, "valid"), sink(invalid, quarantine_out, "quarantine")


def read_routed(spark: SparkSession, ratings_out: str, quarantine_out: str) -> DataFrame:
    """Both outputs as one row per line: ``file, line_no, ok, user_id, item_id, rating, ts``."""
    valid = spark.read.parquet(ratings_out).select(
        "file", "line_no", F.lit(True).alias("ok"), "user_id", "item_id", "rating", "ts"
    )
    invalid = spark.read.parquet(quarantine_out).select(
        "file", "line_no", F.lit(False).alias("ok"),
        F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("long").alias("item_id"),
        F.lit(None).cast("double").alias("rating"), F.lit(None).cast("long").alias("ts"),
    )
    return valid.unionByName(invalid)
