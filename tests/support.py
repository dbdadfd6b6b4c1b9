"""Helpers for tests: a local session and multiset comparison against DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["ratings", "rating_lines", "movies", "pair_cells", "top_cells", "text_lines", "rating_deliveries", "store_folders"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def normalize(value, places: int = 9):
    """Comparable, hashable form of a result value (rows, structs, lists, floats, timestamps)."""
    if hasattr(value, "asDict"):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, places) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def duckdb_rows(sql: str, folder: str, extra: dict | None = None) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, df in (extra or {}).items():
        con.register(name, df)
    return con.execute(sql).fetchall()


def multiset_diff(spark_rows, oracle_rows, places: int = 9):
    """(missing from Spark, unexpected in Spark) as Counters of normalized rows."""
    got = Counter(normalize(r, places) for r in spark_rows)
    want = Counter(normalize(r, places) for r in oracle_rows)
    return want - got, got - want
