"""Streaming similarity job: keep best neighbours current as rating files arrive.

New Parquet files of ``user_id, item_id, rating[, ts]`` dropped into SOURCE
are folded into per-user state and per-pair moments; the best-neighbour
table under WORK/state is re-versioned after every micro-batch. WORK also
holds the stream's checkpoint, so stopping and restarting with the same
WORK resumes without losing or double-counting rows.

Run as a script::

    python -m simkit.jobs.stream SOURCE WORK [--top TOP_PARQUET] [--once] [--every "1 minute"]
"""

from __future__ import annotations

import argparse

from simkit.plans.streams import RATINGS_SCHEMA
from simkit.streaming import similarity as stream_similarity


def main(argv: list[str] | None = None) -> None:
    from simkit.session import build_session

    parser = argparse.ArgumentParser(description="Incremental best neighbours over arriving rating files.")
    parser.add_argument("source", help="folder that new Parquet rating files arrive in")
    parser.add_argument("work", help="folder for the stream checkpoint and the versioned state tables")
    parser.add_argument("--top", help="Parquet best-neighbour table to seed the top table with")
    parser.add_argument("--min-support", type=int, default=10)
    parser.add_argument("--files-per-batch", type=int, default=16)
    parser.add_argument("--once", action="store_true", help="process the files present, then stop")
    parser.add_argument("--every", default="1 minute", help="trigger interval when running continuously")
    parser.add_argument("--partitions", type=int, default=200)
    args = parser.parse_args(argv)

    spark = build_session("simkit-stream", args.partitions)
    source = (
        spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", args.files_per_batch).parquet(args.source)
    )
    top = spark.read.parquet(args.top).select("item_id", "neighbor_id", "corr") if args.top else None
    query = stream_similarity.start(
        source, f"{args.work}/state", f"{args.work}/checkpoint", args.min_support, top, available_now=args.once,
        every=None if args.once else args.every,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
