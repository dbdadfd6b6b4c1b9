"""The exported pair table: text keys ``(a,b)`` and text bags ``{(x,y),...}``.

An export holds one row per stored cell version; a key's newest version is its
current value, as a key-value store read returns it. Parsing is done with
built-in regular-expression and array functions, one row at a time, inside
the scan's codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# '(a,b)' row keys with decimal ids.
ROW_KEY_PATTERN = r"^\((-?[0-9]+),(-?[0-9]+)\)$"
# One '(x,y)' entry of a bag cell.
ENTRY_PATTERN = r"\(([^(),]*),([^(),]*)\)"

ENTRY_TYPE = "array<struct<rating_a:double,rating_b:double>>"


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every ``row_key``: ``row_key, cell, version``.

    ``max_by`` aggregates partially before the shuffle, so a key with many
    versions never gathers them in one task. Versions of a key are distinct.
    """
    return cells.groupBy("row_key").agg(
        F.max_by("cell", "version").alias("cell"), F.max("version").alias("version")
    )


def key_columns(row_key: Column) -> tuple[Column, Column]:
    """``item_a`` and ``item_b`` of a '(a,b)' key."""
    a = F.regexp_extract(row_key, ROW_KEY_PATTERN, 1).cast("long")
    b = F.regexp_extract(row_key, ROW_KEY_PATTERN, 2).cast("long")
    return a.alias("item_a"), b.alias("item_b")


def bag_entries(cell: Column) -> Column:
    """The '(x,y)' entries of a bag cell in cell order, as (rating_a, rating_b)."""
    xs = F.regexp_extract_all(cell, F.lit(ENTRY_PATTERN), 1)
    ys = F.regexp_extract_all(cell, F.lit(ENTRY_PATTERN), 2)
    zipped = F.arrays_zip(xs.alias("x"), ys.alias("y"))
    return F.transform(
        zipped,
        lambda e: F.struct(
            F.trim(e["x"]).cast("double").alias("rating_a"), F.trim(e["y"]).cast("double").alias("rating_b")
        ),
    )


def parsed_bags(cells: DataFrame) -> DataFrame:
    """Current bags as typed columns: ``item_a, item_b, ratings`` (cell order, empty for '{}')."""
    latest = latest_cells(cells)
    a, b = key_columns(F.col("row_key"))
    return latest.select(a, b, bag_entries(F.col("cell")).alias("ratings"))


def bag_rows(cells: DataFrame) -> DataFrame:
    """One typed co-rating row per entry of every current bag, repeats kept."""
    return parsed_bags(cells).select("item_a", "item_b", F.inline("ratings"))
