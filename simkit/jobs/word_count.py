"""Word count: text files in, 'word TAB n' text files out.

Run as a script::

    python -m simkit.jobs.word_count INPUT_FOLDER OUTPUT_FOLDER [--partitions N]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from simkit.operators.text import word_counts
from simkit.sources.text import read_text, word_count_lines, write_lines


def count_words(lines: DataFrame, output: str, text_col: str = "value") -> None:
    """Count tokens of ``lines`` and write them to a new text folder (an existing one is an error)."""
    write_lines(word_count_lines(word_counts(lines, text_col)), output)


def main(argv: list[str] | None = None) -> None:
    from simkit.session import build_session

    parser = argparse.ArgumentParser(description="Count tokens of text files.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session("simkit-word-count", args.partitions)
    count_words(read_text(spark, args.input), args.output)


if __name__ == "__main__":
    main()
