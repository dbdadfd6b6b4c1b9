"""Keep the best-neighbour table current as deliveries of ratings arrive.

After each delivery all ratings so far are paired and every item is ranked anew. The
users' lists that pairing shuffles are smaller than the pair sums of the delivery
before, which adding to them would shuffle as a whole. Pair sums, top table and the log of changes are committed together as one version that names
the delivery, so a stopped run goes on with the first delivery not yet committed.
The first delivery makes the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simkit.jobs.stored import TWO_STAGE_MIN_SUPPORT
from simkit.operators import corating, neighbors, similarity
from simkit.streaming import state


def moments_up_to(ratings: DataFrame, delivery: int) -> DataFrame:
    """Sums of all co-ratings up to a delivery, once per unordered item pair."""
    return corating.moments_of(corating.canonical_co_ratings(ratings.where(F.col("delivery") <= delivery)))


def run(ratings: DataFrame, root: str, min_support: int = TWO_STAGE_MIN_SUPPORT) -> DataFrame:
    """Work off all deliveries in ascending order; the log of changed items.

    ``ratings`` has ``delivery, user_id, item_id, rating``. The log has a row
    ``delivery, item_id, neighbor_id, corr`` for each item whose row in the top
    table is new or differs from the one after the delivery before.
    """
    spark = ratings.sparkSession
    numbers = [r.delivery for r in ratings.select("delivery").distinct().orderBy("delivery").collect()]
    for number in numbers:
        if state.already_done(spark, root, number):
            continue
        before, log = state.read(spark, root, "top"), state.read(spark, root, "log")
        # The ranking reads the sums back, so the pairing runs once.
        base = state.path_of(root, state.next_version(spark, root))
        moments_up_to(ratings, number).write.parquet(f"{base}/moments")
        sums = corating.mirror_moments(spark.read.parquet(f"{base}/moments"))
        neighbors.best_neighbor(similarity.correlations(sums, min_support)).write.parquet(f"{base}/top")
        top = spark.read.parquet(f"{base}/top")
        changed = top if before is None else top.exceptAll(before)
        changed = changed.select(F.lit(number).cast("long").alias("delivery"), "item_id", "neighbor_id", "corr")
        (changed if log is None else log.unionByName(changed)).write.parquet(f"{base}/log")
        state.publish(spark, root, base, number)
    return state.read(spark, root, "log")


def neighbor_changes(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How often each item's best neighbour changed: ``item_id, versions, changes``.

    ``log`` is the log of :func:`run`, and ``deliveries`` holds the numbers of all
    deliveries. ``versions`` counts those after which the top table held the item.
    """
    order = Window.partitionBy("item_id").orderBy("delivery")
    moved = F.col("neighbor_id") != F.lag("neighbor_id").over(order)
    items = log.withColumn("moved", moved).groupBy("item_id").agg(
        F.min("delivery").alias("first"), F.count_if("moved").alias("changes")
    )
    # One row per delivery, so this running count is small.
    later = Window.orderBy(F.desc("delivery"))
    left = deliveries.select("delivery").distinct().select(
        F.col("delivery").alias("first"), F.row_number().over(later).cast("long").alias("versions")
    )
    return items.join(left, "first").select("item_id", "versions", "changes")
