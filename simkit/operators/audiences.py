"""Items watched by largely the same users, found without comparing all pairs.

Every item gets a sketch: its users' hashes fall into bins, and each bin keeps
the smallest. Two items agree in a bin about as often as they share users, so
only pairs that agree in enough bins are compared exactly. One pass makes the
sketches, and they have at most ``BINS`` rows an item, however many users it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simkit.operators import corating

#: Bins of a sketch.
BINS = 256
#: Users of an item that are compared at once, about.
PART_USERS = 50_000


def similar_audiences(ratings: DataFrame, least: float = 0.05) -> DataFrame:
    """Pairs of items whose audiences overlap by ``least`` or more: ``item_a, item_b, common, overlap``.

    An audience is the set of users with a rating of the item; ``overlap`` is
    the users of both items divided by those of either. Both figures are exact
    and ``item_a < item_b``. Rows with a null are ignored. A pair can be missed:
    it must agree in the expected number of bins less two standard deviations,
    which over nine in ten pairs at the very threshold do, and nearly all above it.
    """
    audience = corating.clean_ratings(ratings).select("item_id", "user_id").distinct()
    sizes = audience.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))

    hashed = audience.select("item_id", F.xxhash64("user_id").alias("h"))
    sketch = hashed.groupBy("item_id", F.pmod("h", F.lit(BINS)).alias("bin")).agg(F.min("h").alias("h"))
    # Items that agree in a bin share its hash. A hash that very many items share is split into blocks.
    shared = sketch.select(F.col("h").alias("user_id"), "item_id", F.lit(0).alias("rating"), F.lit(1).alias("m"))
    agree = corating.canonical_from_groups(shared).groupBy("a", "b").agg(F.count(F.lit(1)).alias("bins"))

    small, large = F.least("users_a", "users_b"), F.greatest("users_a", "users_b")
    used = BINS * (1 - F.pow(F.lit(1 - 1 / BINS), F.col("users_a") + F.col("users_b")))
    expected = least * used
    likely = (
        agree.join(sizes.toDF("a", "users_a"), "a").join(sizes.toDF("b", "users_b"), "b")
        .where((small >= least * large) & (F.col("bins") >= expected - 2 * F.sqrt(expected)))
    )

    parts = F.ceil(F.coalesce(sizes.agg(F.max("users")).scalar(), F.lit(1)) / PART_USERS)
    lists = audience.groupBy("item_id", F.pmod(F.xxhash64("user_id", F.lit(1)), parts).alias("part")).agg(
        F.collect_list("user_id").alias("ids")
    )
    both = (
        likely.join(lists.toDF("a", "part", "ids_a"), "a").join(lists.toDF("b", "part", "ids_b"), ["b", "part"])
        .groupBy("a", "b", "users_a", "users_b")
        .agg(F.sum(F.size(F.array_intersect("ids_a", "ids_b"))).alias("common"))
    )
    overlap = F.col("common") / (F.col("users_a") + F.col("users_b") - F.col("common"))
    return both.select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), "common", overlap.alias("overlap")).where(
        F.col("overlap") >= least
    )
