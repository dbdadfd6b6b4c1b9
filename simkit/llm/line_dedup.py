"""Drop lines that many documents repeat, keeping them in one document only.

Only hashes of lines are compared. They are range-partitioned and sorted by
hash, then document from the largest id down, then position. A pass over the
sorted rows takes the first occurrence in each document; the first of those is
the one that stays. A line that fills many partitions sends one row from each to
be merged. The result per document is a run-length
compressed bitmap of the lines to keep; no text is moved to find it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simkit.llm.common import ascii_lower, stored

SPACE = " \t\n\x0b\x0c\r"


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def dropped_lines(docs: DataFrame, least_length: int = 20, least_docs: int = 3) -> DataFrame:
    """Positions of the lines that go: ``doc_id, text_hash, dropped`` (sorted, from 0).

    Lines are equal if they are without white space at both ends and with A-Z
    in lower case. Those of at least ``least_length`` characters in at least
    ``least_docs`` documents go everywhere but in the largest ``doc_id``.
    Rows of one id count as one document, told apart by the hash of their text;
    rows without an id are neither counted nor changed.
    """
    line = ascii_lower(F.btrim("line", F.lit(SPACE)))
    lines = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines()).alias("at", "line"))
        .select("doc_id", "text_hash", "at", line.alias("line"))
        .where(F.char_length("line") >= least_length)
        .select("doc_id", "text_hash", "at", F.xxhash64("line").alias("hash"), F.hash("line").alias("check"))
    )
    lines = stored(lines, "line-hashes")
    # The complement of an id falls as the id rises, so the largest id comes first.
    ordered = lines.withColumn("order", F.bitwise_not("doc_id")).repartitionByRange("hash", "check", "order")
    first = F.row_number().over(Window.partitionBy("hash", "check", "order").orderBy("at")) == 1
    repeated = (
        ordered.select("hash", "check", "order", first.alias("first")).where("first")
        .groupBy("hash", "check").agg(F.count("*").alias("docs"), F.bitwise_not(F.min("order")).alias("keeper"))
        .where(F.col("docs") >= least_docs)
    )
    # Read back from a table, the join is planned by real sizes: a short list is
    # broadcast, and beside a long one the rows of a very common line are split.
    repeated = stored(repeated, "repeated-lines")
    return (
        lines.join(repeated, ["hash", "check"]).where("doc_id <> keeper")
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )


def keep_bitmaps(docs: DataFrame, least_length: int = 20, least_docs: int = 3) -> DataFrame:
    """Every document's ``n_lines``, ``n_dropped`` and ``kept_runs``, beside its other columns.

    ``text`` becomes ``lines``, its parts between line feeds (one empty line
    for a null or empty text). ``kept_runs`` is the keep bitmap as runs of
    (start, length). Existing columns of these names are replaced.
    """
    dropped = dropped_lines(docs, least_length, least_docs)
    added = ("lines", "n_lines", "n_dropped", "kept_runs", "text_hash", "dropped")
    rows = docs.drop(*added).withColumns({"text_hash": F.xxhash64("text"), "lines": _lines()}).drop("text")
    joined = rows.join(dropped, ["doc_id", "text_hash"], "left").withColumn(
        "dropped", F.coalesce("dropped", F.array().cast("array<int>"))
    )
    # Kept runs lie between neighbouring dropped lines, and before and after them.
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda at: at + 1))
    ends = F.concat("dropped", F.array(F.size("lines")))
    runs = F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("start"), (end - start).alias("length")))
    return joined.select(
        *[c for c in joined.columns if c not in ("text_hash", "dropped")],
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.filter(runs, lambda run: run["length"] > 0).alias("kept_runs"),
    )


def kept_text() -> Column:
    """The text that a row of :func:`keep_bitmaps` keeps; empty if no line stays."""
    parts = F.transform("kept_runs", lambda run: F.slice("lines", run["start"] + 1, run["length"]))
    return F.array_join(F.flatten(parts), "\n")
