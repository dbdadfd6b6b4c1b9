"""Properties on random small inputs, checked against brute-force Python.

The blocked join is exercised by a tiny ``block_rows``, which splits every
user with more than that many distinct rows into several blocks, as a heavy
user would be on real data.
"""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from simkit.operators import corating, similarity

RATINGS = "user_id long, item_id long, rating double"

row = st.tuples(
    st.integers(1, 6),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.sampled_from([1.0, 2.0, 2.5, 3.0, 4.0, 5.0])),
)
rows_strategy = st.lists(row, min_size=0, max_size=60)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def brute_pairs(rows, positional=False):
    by_user = defaultdict(list)
    for u, i, r in rows:
        if i is not None and r is not None:
            by_user[u].append((i, r))
    out = []
    for hist in by_user.values():
        for p, (ia, xa) in enumerate(hist):
            for q, (ib, xb) in enumerate(hist):
                if p == q:
                    continue
                if positional or ia != ib:
                    out.append((ia, ib, xa, xb))
    return out


def brute_moments(pairs):
    m = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0.0, 0.0])
    for a, b, x, y in pairs:
        s = m[(a, b)]
        s[0] += 1
        s[1] += x
        s[2] += y
        s[3] += x * x
        s[4] += y * y
        s[5] += x * y
    return {k: tuple(v) for k, v in m.items()}


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 2, 2048]))
def test_moments_match_brute_force(spark, rows, block_rows):
    df = spark.createDataFrame(rows, RATINGS)
    got = {
        (r.item_a, r.item_b): (r.n, r.sum_x, r.sum_y, r.sum_xx, r.sum_yy, r.sum_xy)
        for r in corating.pair_moments(df, block_rows=block_rows).collect()
    }
    assert got == brute_moments(brute_pairs(rows))


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 3]))
def test_positional_moments_match_brute_force(spark, rows, block_rows):
    df = spark.createDataFrame(rows, RATINGS)
    got = {
        (r.item_a, r.item_b): (r.n, r.sum_x, r.sum_y, r.sum_xx, r.sum_yy, r.sum_xy)
        for r in corating.pair_moments(df, corating.POSITIONAL, block_rows=block_rows).collect()
    }
    assert got == brute_moments(brute_pairs(rows, positional=True))


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 2048]))
def test_co_rating_rows_match_brute_force(spark, rows, block_rows):
    df = spark.createDataFrame(rows, RATINGS)
    for mode, positional in ((corating.DISTINCT_ITEMS, False), (corating.POSITIONAL, True)):
        got = sorted(tuple(r) for r in corating.co_ratings(df, mode, block_rows=block_rows).collect())
        assert got == sorted(brute_pairs(rows, positional))


@SETTINGS
@given(rows_strategy)
def test_correlation_is_symmetric_and_bounded(spark, rows):
    df = spark.createDataFrame(rows, RATINGS)
    corr = {(r.item_a, r.item_b): r.corr for r in similarity.correlations(corating.pair_moments(df), 1).collect()}
    for (a, b), c in corr.items():
        assert corr[(b, a)] == c
        assert -1.0 <= c <= 1.0
        assert not math.isnan(c)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(u, i, float((u * i) % 5 + 1)) for u in range(40) for i in range(8) if (u + i) % 3]
    df = spark.createDataFrame(rows, RATINGS)
    base = sorted(tuple(r) for r in similarity.correlations(corating.pair_moments(df), 5).collect())
    for n in (1, 7):
        again = sorted(
            tuple(r) for r in similarity.correlations(corating.pair_moments(df.repartition(n)), 5).collect()
        )
        assert again == base


@SETTINGS
@given(rows_strategy, st.integers(1, 5))
def test_star_join_equals_full_pairing_for_one_item(spark, rows, item):
    df = spark.createDataFrame(rows, RATINGS)
    star = {tuple(r) for r in corating.moments_with_item(df, item).collect()}
    full = {tuple(r) for r in corating.pair_moments(df).where(f"item_a = {item}").collect()}
    assert star == full
