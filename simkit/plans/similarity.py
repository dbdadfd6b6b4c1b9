"""Similarity queries over a data folder's ``ratings`` table.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame over
the whole table. They share one pipeline:

    scan(user_id, item_id, rating) -> counted groups -> blocked self-join on user
      -> partial moments -> exchange(item pair) -> final moments -> mirror
      -> support filter -> rounded Pearson -> ranking
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simkit.operators import audiences, corating, neighbors, similarity
from simkit.sources import tables

LOOKUP_ITEM = 50
TOP_K = 10


def _moments(spark: SparkSession, data_dir: str, pairing: str = corating.DISTINCT_ITEMS) -> DataFrame:
    return corating.pair_moments(tables.ratings(spark, data_dir), pairing)


def _correlations(spark: SparkSession, data_dir: str, min_support: int = 10, pairing=corating.DISTINCT_ITEMS):
    moments = corating.pair_moments(tables.ratings(spark, data_dir), pairing, min_support=min_support)
    return similarity.correlations(moments, min_support)


def most_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item, the other item whose ratings correlate best (support >= 10)."""
    return neighbors.best_neighbor(_correlations(spark, data_dir, 10))


def most_similar_items_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best neighbour per item where a user's repeated ratings of one item pair it with itself."""
    return neighbors.best_neighbor(_correlations(spark, data_dir, 10, corating.POSITIONAL))


def pair_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-rating count and the five Pearson sums per ordered item pair, no threshold."""
    return _moments(spark, data_dir)


def min_support_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered item pairs co-rated at least 10 times: ``item_a, item_b, n``."""
    moments = corating.pair_moments(tables.ratings(spark, data_dir), min_support=10)
    return moments.select("item_a", "item_b", "n")


def min_support_11(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered item pairs co-rated at least 11 times: ``item_a, item_b, n``."""
    moments = corating.pair_moments(tables.ratings(spark, data_dir), min_support=11)
    return moments.select("item_a", "item_b", "n")


def item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded correlation and support of every ordered pair with n >= 10."""
    return _correlations(spark, data_dir, 10)


def corr_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded ``r`` beside the rounded ``corr`` for every supported pair."""
    moments = corating.pair_moments(tables.ratings(spark, data_dir), min_support=10)
    return similarity.correlations(moments, 10, keep_raw=True).select("item_a", "item_b", "r", "corr")


def corr_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supported pairs with a constant side, reported with correlation 0."""
    moments = corating.pair_moments(tables.ratings(spark, data_dir), min_support=10)
    return similarity.zero_variance_pairs(moments, 10)


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's full neighbour list, negatives included, best first."""
    return neighbors.neighbor_lists(_correlations(spark, data_dir, 10))


def _item_correlations(spark: SparkSession, data_dir: str, item_id: int, min_support: int = 10) -> DataFrame:
    moments = corating.moments_with_item(tables.ratings(spark, data_dir), item_id, min_support)
    return similarity.correlations(moments, min_support)


def item_lookup(spark: SparkSession, data_dir: str, item_id: int = LOOKUP_ITEM) -> DataFrame:
    """One item's neighbour list as a single nested row (item 50 by default).

    Only the item's own pairs are computed, with a star join on user.
    """
    return neighbors.neighbor_lists(_item_correlations(spark, data_dir, item_id))


def similar_to_item(spark: SparkSession, data_dir: str, item_id: int = LOOKUP_ITEM) -> DataFrame:
    """All qualifying neighbours of one item with correlation and support (item 50 by default).

    Only the item's own pairs are computed, with a star join on user.
    """
    return neighbors.neighbors_of(_item_correlations(spark, data_dir, item_id), item_id)


def top_k_neighbors(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k best-correlated neighbours of every item, ranked."""
    return neighbors.top_k(_correlations(spark, data_dir, 10), k)


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the ten unrated items that most resemble what the user rated highly."""
    return neighbors.recommend(tables.ratings(spark, data_dir), top_k_neighbors(spark, data_dir))


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that largely the same users rate, whatever they think of them: 5% of the users of either, or more."""
    return audiences.similar_audiences(tables.ratings(spark, data_dir))


def threshold_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose best neighbour differs between support thresholds 10 and 11.

    One aggregation over the pairs with n >= 10 keeps both winners of an item.
    """
    place = F.struct((-F.col("corr")).alias("k"), F.col("item_b").alias("id"))
    best = _correlations(spark, data_dir, 10).groupBy("item_a").agg(
        F.min(place).alias("at_10"), F.min(F.when(F.col("n") >= 11, place)).alias("at_11")
    )
    return best.where(~F.col("at_10").eqNullSafe(F.col("at_11"))).select(
        F.col("item_a").alias("item_id"),
        F.col("at_10.id").alias("neighbor_10"), (F.lit(0.0) - F.col("at_10.k")).alias("corr_10"),
        F.col("at_11.id").alias("neighbor_11"), (F.lit(0.0) - F.col("at_11.k")).alias("corr_11"),
    )


def mutual_best_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs that are each other's best neighbour at support 10."""
    return neighbors.mutual_best(most_similar_items(spark, data_dir))


def best_neighbor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the best-neighbour graph: ``item_id, cluster_id, size``."""
    best = most_similar_items(spark, data_dir)
    edges = best.select(F.col("item_id").alias("src"), F.col("neighbor_id").alias("dst"))
    labels = neighbors.connected_components(edges)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select("item_id", "cluster_id", "size")


def support_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ordered pairs have each co-rating count, and how many have at least it."""
    hist = _moments(spark, data_dir).groupBy("n").agg(F.count(F.lit(1)).alias("pairs"))
    # The histogram has one row per distinct support value, never more than
    # the largest support, so the running sum over it runs in one task on a
    # small table however large the ratings are.
    tail = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select("n", "pairs", F.sum("pairs").over(tail).alias("pairs_at_least"))


def similarity_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity job's counters: ratings, co-ratings, pairs, supported pairs and result rows.

    All pair counters come from one aggregate over the moments, so the
    pairing runs once; the row count is a scalar subquery over the scan.
    """
    rows = corating.clean_ratings(tables.ratings(spark, data_dir)).agg(F.count(F.lit(1))).scalar()
    supported = F.col("n") >= 10
    return _moments(spark, data_dir).agg(
        rows.alias("ratings"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("co_ratings"),
        F.count(F.lit(1)).alias("pairs"),
        F.coalesce(F.sum(supported.cast("long")), F.lit(0)).alias("supported_pairs"),
        F.countDistinct(F.when(supported, F.col("item_a"))).alias("result_rows"),
    )
