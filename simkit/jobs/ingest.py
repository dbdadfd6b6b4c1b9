"""Ingest uploaded rating lines: validate, quarantine, store typed ratings.

Valid lines become a typed Parquet ratings table; invalid ones go, with their
file and line number and raw text, to a quarantine folder. Both outputs are
published all-or-nothing. The validation result is checkpointed once so the
two outputs (and any job that follows) do not re-parse the lines.

Run as a script::

    python -m simkit.jobs.ingest LINES_PARQUET RATINGS_OUT QUARANTINE_OUT [--result RESULT_OUT]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simkit.session import ensure_checkpoint_dir
from simkit.sources.rating_lines import validate
from simkit.sources.text import publish

TYPED_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def validate_and_route(lines: DataFrame, ratings_out: str, quarantine_out: str) -> DataFrame:
    """Validate ``file, line_no, line`` rows; write valid and invalid rows; return the checked rows.

    The returned frame is ``file, line_no, ok, user_id, item_id, rating, ts``,
    read from a reliable checkpoint in the shared checkpoint folder.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    checked = validate(lines).checkpoint()
    publish(checked.where("ok").select("file", "line_no", *TYPED_COLUMNS), ratings_out, "parquet")
    publish(checked.where(~F.col("ok")).select("file", "line_no", "line"), quarantine_out, "parquet")
    return checked.drop("line")


def main(argv: list[str] | None = None) -> None:
    from simkit.jobs.most_similar import best_neighbors
    from simkit.session import build_session

    parser = argparse.ArgumentParser(description="Validate and store uploaded rating lines.")
    parser.add_argument("lines", help="Parquet table of file, line_no, line")
    parser.add_argument("ratings_out")
    parser.add_argument("quarantine_out")
    parser.add_argument("--result", help="also write best neighbours (support 10) here as Parquet")
    parser.add_argument("--partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark: SparkSession = build_session("simkit-ingest", args.partitions)
    validate_and_route(spark.read.parquet(args.lines), args.ratings_out, args.quarantine_out)
    if args.result:
        publish(best_neighbors(spark.read.parquet(args.ratings_out)), args.result, "parquet")


if __name__ == "__main__":
    main()
