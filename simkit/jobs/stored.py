"""The two-stage similarity job over stored tables.

Stage 1 pairs the ratings and stores every ordered pair's counted bag in a
versioned pair table. Stage 2 reads only that table, correlates each bag at
its support threshold, picks every item's best neighbour and upserts the
winners into a versioned top table. Stage 2 can rerun alone, and rerunning
it with the same pair table leaves the top table unchanged.

Run as a script::

    python -m simkit.jobs.stored RATING_FILES PAIR_TABLE TOP_TABLE [--min-support 11]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simkit.operators import bags, neighbors, similarity
from simkit.sources import versioned

TWO_STAGE_MIN_SUPPORT = 11


def build_pair_table(ratings: DataFrame, pair_table: str) -> int:
    """Stage 1: store the counted bag of every co-rated ordered pair; returns the version.

    A rerun writes a new complete version, so the table is replaced, never appended to.
    """
    return versioned.commit(bags.pair_bags(ratings), pair_table)


def moments_from_pair_table(spark: SparkSession, pair_table: str) -> DataFrame:
    """Pair moments straight from the stored counted bags, one row per pair, no shuffle."""
    stored = versioned.read_latest(spark, pair_table)
    return stored.select("item_a", "item_b", *bags.moments_of_counted(F.col("counts")))


def refresh_top_table(
    spark: SparkSession, pair_table: str, top_table: str, min_support: int = TWO_STAGE_MIN_SUPPORT
) -> int:
    """Stage 2: correlate the stored pairs, upsert each item's best neighbour; returns the version."""
    best = neighbors.best_neighbor(similarity.correlations(moments_from_pair_table(spark, pair_table), min_support))
    if versioned.latest_version(spark, top_table) is None:  # the first run
        return versioned.commit(best, top_table)
    return versioned.upsert(spark, top_table, best, ["item_id"])


def main(argv: list[str] | None = None) -> None:
    from simkit.session import build_session
    from simkit.sources.rating_lines import read_ratings

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("ratings", help="folder of tab-separated rating files (read leniently)")
    parser.add_argument("pair_table", help="versioned pair table folder")
    parser.add_argument("top_table", help="versioned top table folder (made by the first run)")
    parser.add_argument("--min-support", type=int, default=TWO_STAGE_MIN_SUPPORT)
    parser.add_argument("--partitions", type=int, default=200)
    parser.add_argument("--stage", choices=["both", "pairs", "top"], default="both")
    args = parser.parse_args(argv)
    spark = build_session("simkit-two-stage", args.partitions)
    if args.stage in ("both", "pairs"):
        build_pair_table(read_ratings(spark, args.ratings), args.pair_table)
    if args.stage in ("both", "top"):
        refresh_top_table(spark, args.pair_table, args.top_table, args.min_support)


if __name__ == "__main__":
    main()
