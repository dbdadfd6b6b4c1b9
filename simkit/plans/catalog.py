"""Catalog-facing reports: the similarity results and rating volume per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simkit.operators import corating, neighbors, similarity
from simkit.plans.similarity import LOOKUP_ITEM, most_similar_items
from simkit.sources import tables


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog item: ``item_id, title, rows, raters, mean_rating``.

    Counts use the rows the similarity jobs use (user, item and rating all
    present). Items nobody rated appear with zero rows and a null mean, so
    the catalog's coverage is visible.
    """
    per_item = (
        corating.clean_ratings(tables.ratings(spark, data_dir))
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("user_id").alias("raters"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    movies = tables.read_table(spark, data_dir, "movies", "item_id", "title")
    return movies.join(per_item, "item_id", "left").select(
        "item_id",
        "title",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("raters"), F.lit(0)).alias("raters"),
        "mean_rating",
    )


def best_neighbor_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The support-10 best neighbours with both titles: ``item_id, title, neighbor_id, neighbor_title, corr``.

    Ids missing from the catalog keep their row with a null title.
    """
    best = most_similar_items(spark, data_dir)
    titles = tables.read_table(spark, data_dir, "movies", "item_id", "title")
    named = best.join(titles, "item_id", "left")
    other = titles.select(F.col("item_id").alias("neighbor_id"), F.col("title").alias("neighbor_title"))
    return named.join(other, "neighbor_id", "left").select("item_id", "title", "neighbor_id", "neighbor_title", "corr")


def similar_to_title(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """All qualifying neighbours of one film by title: ``title, neighbor_title, corr, n``.

    Films are identified by their exact titles, so films that share one count
    as one item. The default is the title of item 50. Ratings of items that
    the catalog doesn't hold are ignored.
    """
    movies = tables.read_table(spark, data_dir, "movies", "item_id", "title")
    if title is None:
        found = movies.where(F.col("item_id") == LOOKUP_ITEM).first()
        title = found and found.title
    rated = tables.ratings(spark, data_dir).join(movies, "item_id").select(
        "user_id", F.col("title").alias("item_id"), "rating"
    )
    similar = similarity.correlations(corating.moments_with_item(rated, title, min_support=10), 10)
    return neighbors.neighbors_of(similar, title).select(
        F.col("item_id").alias("title"), F.col("neighbor_id").alias("neighbor_title"), "corr", "n"
    )
