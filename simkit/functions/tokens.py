"""Whitespace tokenisation of the word-count jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of characters other than these five delimiters:
# space, tab, line feed, carriage return and form feed. Vertical tab, no-break
# space and every other Unicode space belong to tokens, so the class is listed
# explicitly rather than written as \s.
TOKEN_PATTERN = "[^ \t\n\r\f]+"


def tokens(text: Column) -> Column:
    """Array of tokens of a string column; empty for null, empty or blank text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))
