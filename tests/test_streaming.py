"""Streaming jobs: batches in any order, restarts, replays and late rows."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from simkit.operators import corating, neighbors, similarity

RATINGS = "user_id long, item_id long, rating double, ts long"


def _rows():
    rows = []
    for u in range(30):
        for i in range(6):
            if (u + i) % 4:
                rows.append((u, i, float((u * 7 + i * 3) % 5 + 1), 1000 + u * 10 + i))
    rows += [(3, 1, 5.0, 5), (3, 1, 5.0, 5), (4, None, 2.0, 6), (5, 2, None, 7)]
    return rows


def _expected(spark, rows, min_support=3):
    df = spark.createDataFrame(rows, RATINGS)
    best = neighbors.best_neighbor(similarity.correlations(corating.pair_moments(df), min_support))
    moments = corating.pair_moments(df)
    return sorted(tuple(r) for r in best.collect()), sorted(tuple(r) for r in moments.collect())


def _drop(spark, rows, folder):
    spark.createDataFrame(rows, RATINGS).coalesce(1).write.mode("append").parquet(folder)


def _stopped_before_commit(work, copy):
    """A copy of a stream's work folder as a stop just before Spark's last commit leaves it."""
    commits = next(Path(work).rglob("commits"))
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    lost = {str(last), f".{last}.crc"}
    shutil.copytree(work, copy, ignore=lambda folder, names: lost & set(names) if Path(folder) == commits else ())


def test_incremental_pairing_rejects_positional(spark):
    groups = spark.createDataFrame([(1, 1, 1.0, 1, 0)], "user_id long, item_id long, rating double, m long, m0 long")
    with pytest.raises(ValueError):
        corating.canonical_from_groups(groups, corating.POSITIONAL)


class _State:
    """A stand-in for Spark's per-group state in unit tests."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value
