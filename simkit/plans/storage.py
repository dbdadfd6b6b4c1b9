"""Queries over the stored pair and top tables and their text exports.

``pair_cells`` is an export of a stored pair table (one row per cell version)
and ``top_cells`` the best-neighbour table an earlier run left behind. Jobs
that update a table write a new version under the shared scratch folder and
read that version back, so the input tables are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simkit.jobs import deliveries, stored
from simkit.operators import bags, corating, neighbors, similarity
from simkit.plans.similarity import most_similar_items
from simkit.session import scratch_path
from simkit.sources import pair_cells, rating_lines, tables, versioned
from simkit.sources.text import packed_ratings

TOP_COLUMNS = ["item_id", "neighbor_id", "corr"]


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "pair_cells", "row_key", "cell", "version")


def pair_cells_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every key of the exported pair table, unchanged."""
    return pair_cells.latest_cells(_cells(spark, data_dir))


def pair_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct '(a,b)' key as two id columns and as the text-file key 'a,b'."""
    keys = tables.read_table(spark, data_dir, "pair_cells", "row_key").distinct()
    a, b = pair_cells.key_columns(F.col("row_key"))
    return keys.select("row_key", a, b).withColumn(
        "pair_key", F.concat_ws(",", F.col("item_a").cast("string"), F.col("item_b").cast("string"))
    )


def pair_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key's current bag as typed columns: ``item_a, item_b, ratings`` in cell order."""
    return pair_cells.parsed_bags(_cells(spark, data_dir))


def packed_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current bag as a typed array and as the flat 'x,y,x,y' packed text."""
    bag = pair_cells.parsed_bags(_cells(spark, data_dir))
    return bag.select("item_a", "item_b", "ratings", packed_ratings(F.col("ratings")).alias("packed"))


def bag_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed co-rating row per entry of every current bag cell."""
    return pair_cells.bag_rows(_cells(spark, data_dir))


def moments_from_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair moments of every non-empty current bag, computed in place per row."""
    bag = pair_cells.parsed_bags(_cells(spark, data_dir)).where(F.size("ratings") > 0)
    return bag.select("item_a", "item_b", *bags.moments_of_bag(F.col("ratings")))


def item_correlations_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded correlation and support of stored pairs with n >= 11."""
    return similarity.correlations(moments_from_bags(spark, data_dir), stored.TWO_STAGE_MIN_SUPPORT)


def best_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best neighbour per item from the stored pair table at support 11."""
    return neighbors.best_neighbor(item_correlations_stored(spark, data_dir))


def _top_store(spark: SparkSession, data_dir: str) -> str:
    """A fresh versioned top table seeded with ``top_cells`` as its first version."""
    root = scratch_path(spark, "top")
    versioned.commit(tables.read_table(spark, data_dir, "top_cells", *TOP_COLUMNS), root)
    return root


def top_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the exported pair table at support 11 and upsert winners into the top table."""
    root = _top_store(spark, data_dir)
    versioned.upsert(spark, root, best_neighbor(spark, data_dir), ["item_id"])
    return versioned.read_latest(spark, root)


def top_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the support-10 best neighbours of ``ratings`` into the top table."""
    root = _top_store(spark, data_dir)
    versioned.upsert(spark, root, most_similar_items(spark, data_dir), ["item_id"])
    return versioned.read_latest(spark, root)


def stored_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders of stored tables that lie below the newest three committed versions."""
    return versioned.superseded_folders(tables.read_table(spark, data_dir, "store_folders"))


def top_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a fresh best-neighbour result differs from the stored top table, per item."""
    old = tables.read_table(spark, data_dir, "top_cells", *TOP_COLUMNS)
    diff = neighbors.compare_results(old, most_similar_items(spark, data_dir), "old", "new")
    change = (
        F.when(F.col("neighbor_old").isNull(), F.lit("added"))
        .when(F.col("neighbor_new").isNull(), F.lit("kept_stale"))
        .otherwise(F.lit("changed"))
    )
    return diff.select(
        "item_id",
        F.col("neighbor_old").alias("old_neighbor"),
        F.col("corr_old").alias("old_corr"),
        F.col("neighbor_new").alias("new_neighbor"),
        F.col("corr_new").alias("new_corr"),
        change.alias("change"),
    )


def pair_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the pair table of ``ratings``; returns the stored rows with full bags."""
    root = scratch_path(spark, "pairs")
    stored.build_pair_table(tables.ratings(spark, data_dir), root)
    return bags.with_expanded(versioned.read_latest(spark, root))


def _imported_pair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported pair table as counted bags; empty bags stay as n = 0."""
    parsed = pair_cells.parsed_bags(_cells(spark, data_dir))
    counted = bags.counted_bags(
        parsed.select("item_a", "item_b", F.inline("ratings")).withColumn("w", F.lit(1).cast("long"))
    )
    empty = parsed.where(F.size("ratings") == 0).select(
        "item_a", "item_b", F.lit(0).cast("long").alias("n"), F.array().cast(bags.COUNTED_TYPE).alias("counts")
    )
    return counted.unionByName(empty)


def pair_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fresh bags of ``ratings`` into the stored pair table; a rewritten key replaces its bag."""
    root = scratch_path(spark, "pairs")
    versioned.commit(_imported_pair_table(spark, data_dir), root)
    fresh = bags.pair_bags(tables.ratings(spark, data_dir))
    versioned.upsert(spark, root, fresh, ["item_a", "item_b"])
    return bags.with_expanded(versioned.read_latest(spark, root))


def pair_bags_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bags of an earlier user population merged with bags of current ratings."""
    single = F.transform("ratings", lambda e: F.struct(e["rating_a"], e["rating_b"], F.lit(1).cast("long").alias("count")))
    kept = pair_cells.parsed_bags(_cells(spark, data_dir)).select("item_a", "item_b", single.alias("counts"))
    fresh = bags.pair_bags(tables.ratings(spark, data_dir))
    return bags.with_expanded(bags.merge_counted(kept, fresh))


def most_similar_items_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best neighbour at support 10 over stored bags plus current ratings."""
    fresh = corating.moments_of(corating.canonical_co_ratings(tables.ratings(spark, data_dir)))
    both = corating.merge_moments(moments_from_bags(spark, data_dir), fresh)
    return neighbors.best_neighbor(similarity.correlations(both, 10))


def most_similar_items_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-stage job: lenient-read rating lines, store pairs, upsert support-11 winners."""
    lines = tables.read_table(spark, data_dir, "rating_lines", "line")
    ratings = rating_lines.parse_lenient(lines)
    pairs_root = scratch_path(spark, "pairs")
    top_root = _top_store(spark, data_dir)
    stored.build_pair_table(ratings, pairs_root)
    stored.refresh_top_table(spark, pairs_root, top_root)
    return versioned.read_latest(spark, top_root)


def top_table_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivery of ratings changes in the top table, from the first run on."""
    ratings = tables.read_table(spark, data_dir, "rating_deliveries", "delivery", "user_id", "item_id", "rating")
    return deliveries.run(ratings, scratch_path(spark, "deliveries"))


def neighbor_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each item's best neighbour changed from delivery to delivery."""
    numbers = tables.read_table(spark, data_dir, "rating_deliveries", "delivery")
    return deliveries.neighbor_changes(top_table_by_delivery(spark, data_dir), numbers)
