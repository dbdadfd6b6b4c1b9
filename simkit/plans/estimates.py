"""Approximate answers for sizing and exploration.

Each estimate states its error bound; all run as one distributed pass with
bounded memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simkit.operators import corating, similarity
from simkit.operators.text import words
from simkit.plans.quality import user_fanout
from simkit.sources import tables

# Relative standard deviation of the HyperLogLog++ distinct counts: 1%, so
# a 5% error is five standard deviations and 15% is out of reach.
RATERS_RSD = 0.01

HISTORY_QUANTILES = [0.5, 0.9, 0.99, 0.999]
# Rank accuracy of percentile_approx: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 100_000

# Heavy hitters: report words with an estimated share of at least 0.095%. A
# sketch that tracks this many words errs by at most 3.5 / 100,000 = 0.0035%
# of all tokens, so every word above 0.1% is reported and none below 0.09% is.
# No more than 1 / 0.0009 words can have such a share.
HEAVY_HITTER_TRACKED = 100_000
HEAVY_HITTER_CUTOFF = 0.00095
HEAVY_HITTER_MOST = 1112


def item_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raters per item (HyperLogLog++, 1% relative error)."""
    r = tables.read_table(spark, data_dir, "ratings", "user_id", "item_id").where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    )
    return r.groupBy("item_id").agg(F.approx_count_distinct("user_id", RATERS_RSD).cast("long").alias("raters"))


def history_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of per-user history length, each an actual length."""
    d = corating.clean_ratings(tables.ratings(spark, data_dir)).groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))
    qs = d.agg(F.percentile_approx("d", HISTORY_QUANTILES, QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in HISTORY_QUANTILES]).alias("q"), F.col("v").alias("d_q"))
    return qs.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("d_q").cast("long"))


def pair_support_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-ratings and supported (n >= 10) pairs a full run would produce.

    ``co_ratings`` comes from per-user item counts alone (d² minus same-item
    row pairs), with no pairing. ``supported_pairs`` does pair the rows, in one
    orientation and with a single counter instead of the five sums, and
    doubles it. Both figures are exact.
    """
    r = tables.ratings(spark, data_dir)
    co = user_fanout(r).agg(F.sum("fanout")).scalar()
    half = corating.canonical_co_ratings(r, corating.DISTINCT_ITEMS)
    support = half.groupBy("a", "b").agg(F.sum("w").alias("n"))
    supported = support.agg(F.sum(F.when(F.col("n") >= 10, 2).otherwise(0))).scalar()
    return spark.range(1).select(
        F.coalesce(co, F.lit(0)).cast("long").alias("co_ratings"),
        F.coalesce(supported, F.lit(0)).cast("long").alias("supported_pairs"),
    )


def item_correlations_approx(
    spark: SparkSession, data_dir: str, fraction: float = 0.25, min_support: int = 10
) -> DataFrame:
    """Item-item correlations from a deterministic sample of users.

    Every user is kept or dropped as a whole (by a hash of the id), so each
    kept user's co-ratings are exact and the pairing work, which grows with
    Σ d² over the kept users, falls to about ``fraction`` of the full join.
    Correlations are computed over the kept users; ``n`` is the scaled
    support estimate, ``n_sampled`` the sampled support, and pairs are kept
    when the estimate reaches ``min_support``. This is a sampling operator by
    design: use the exact ``item_correlations`` when the join is affordable.
    """
    r = tables.ratings(spark, data_dir)
    keep = F.pmod(F.xxhash64("user_id"), F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000))
    moments = corating.pair_moments(r.where(keep))
    est = F.round(F.col("n") / F.lit(fraction)).cast("long")
    corr = similarity.correlations(moments.where(est >= min_support), 1)
    return corr.select(
        "item_a", "item_b", "corr", F.round(F.col("n") / F.lit(fraction)).cast("long").alias("n"),
        F.col("n").alias("n_sampled"),
    )


def frequent_words(tokens: DataFrame, tracked: int = HEAVY_HITTER_TRACKED) -> DataFrame:
    """Words (column ``word``) with an estimated share of at least 0.095%: ``word, n``.

    One aggregation gives the number of tokens and a sketch that tracks
    ``tracked`` words, so memory stays bounded however many words there are.
    """
    top = F.expr(f"approx_top_k(word, {HEAVY_HITTER_MOST}, {tracked})")
    found = tokens.agg(F.count(F.lit(1)).alias("total"), top.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.col("total") * HEAVY_HITTER_CUTOFF).select(
        F.col("item").alias("word"), F.col("count").alias("n")
    )


def word_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least ~0.1% of all tokens, with estimated counts, in one pass."""
    return frequent_words(words(tables.read_table(spark, data_dir, "text_lines", "value")))
