"""Small hand-built inputs with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from simkit.functions.correlation import round3
from simkit.operators import corating, neighbors, similarity
from simkit.operators.text import word_counts

RATINGS = "user_id long, item_id long, rating double"

# Rating matrix: rows are items 1..6, columns users 1..12; None = not rated.
MATRIX = {
    1: [1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 3, 4],
    2: [1, 2, 3, 4, 5, 1, 2, 3, 4, 5, None, None],
    3: [5, 4, 3, 2, 1, 5, 4, 3, 2, 1, 3, 2],
    4: [3, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3, None],
    5: [2, 1, 4, 3, 5, 2, 2, 4, 3, 5, 1, 5],
    6: [1, 2, 3, 4, 5, 1, 2, 3, 4, None, None, None],
}


@pytest.fixture
def matrix(spark):
    rows = [
        (u + 1, item, float(v))
        for item, vals in MATRIX.items()
        for u, v in enumerate(vals)
        if v is not None
    ]
    return spark.createDataFrame(rows, RATINGS)


def _best(spark, ratings, min_support):
    moments = corating.pair_moments(ratings)
    return sorted(tuple(r) for r in neighbors.best_neighbor(similarity.correlations(moments, min_support)).collect())


def test_matrix_moments_and_counts(matrix):
    moments = {(r.item_a, r.item_b): r for r in corating.pair_moments(matrix).collect()}
    assert len(moments) == 30
    assert sum(r.n for r in moments.values()) == 308
    m15 = moments[(1, 5)]
    assert (m15.n, m15.sum_x, m15.sum_y, m15.sum_xx, m15.sum_yy, m15.sum_xy) == (12, 37, 37, 135, 139, 131)
    m51 = moments[(5, 1)]
    assert (m51.sum_x, m51.sum_y, m51.sum_xx, m51.sum_yy) == (37, 37, 139, 135)


def test_matrix_correlations(matrix):
    corr = {(r.item_a, r.item_b): (r.corr, r.n) for r in similarity.correlations(corating.pair_moments(matrix), 10).collect()}
    assert len(corr) == 20
    assert corr[(1, 2)] == (1.0, 10)
    assert corr[(1, 3)] == (-1.0, 12)
    assert corr[(1, 4)] == (0.0, 11)
    assert corr[(1, 5)] == (0.741, 12)
    assert corr[(2, 5)] == (0.816, 10)
    assert corr[(3, 5)] == (-0.741, 12)
    assert all(corr[(a, b)] == corr[(b, a)] for a, b in corr)
    assert not any(6 in k for k in corr)


@pytest.mark.parametrize(
    "support,expected",
    [
        (10, [(1, 2, 1.0), (2, 1, 1.0), (3, 4, 0.0), (4, 1, 0.0), (5, 2, 0.816)]),
        (11, [(1, 5, 0.741), (3, 4, 0.0), (4, 1, 0.0), (5, 1, 0.741)]),
        (12, [(1, 5, 0.741), (3, 5, -0.741), (5, 1, 0.741)]),
    ],
)
def test_matrix_best_neighbor(spark, matrix, support, expected):
    assert _best(spark, matrix, support) == expected


def test_rounding_midpoints(spark):
    df = spark.createDataFrame(
        [(0.0625,), (0.1875,), (0.0125,), (0.0375,), (0.0005,), (-0.0004,), (-0.0625,), (0.9995,)], "r double"
    )
    got = [r[0] for r in df.select(round3(F.col("r"))).collect()]
    assert got == [0.062, 0.188, 0.013, 0.037, 0.0, 0.0, -0.062, 1.0]
    assert all(str(v) != "-0.0" for v in got)


def test_rounding_through_the_pipeline(spark):
    x = [5, 2, 4, 5, 5, 5, 3, 3, 4, 4]
    y = [2, 5, 2, 3, 3, 5, 1, 1, 5, 5]
    rows = [(u, 1, float(a)) for u, a in enumerate(x)] + [(u, 2, float(b)) for u, b in enumerate(y)]
    corr = similarity.correlations(corating.pair_moments(spark.createDataFrame(rows, RATINGS)), 10, keep_raw=True)
    r = corr.where("item_a = 1").first()
    assert r.r == pytest.approx(0.0625)
    assert r.corr == 0.062


def test_tie_after_rounding_goes_to_smallest_id(spark):
    raw = spark.createDataFrame([(1, 3, 0.8764, 20), (1, 2, 0.8761, 20)], "item_a long, item_b long, r double, n long")
    corr = raw.select("item_a", "item_b", round3(F.col("r")).alias("corr"), "n")
    assert [tuple(r) for r in neighbors.best_neighbor(corr).collect()] == [(1, 2, 0.876)]


def test_zero_variance_is_zero_and_kept(spark):
    rows = [(u, 1, 3.0) for u in range(12)] + [(u, 2, float(u % 5 + 1)) for u in range(12)]
    moments = corating.pair_moments(spark.createDataFrame(rows, RATINGS))
    corr = similarity.correlations(moments, 10).collect()
    assert sorted((r.item_a, r.item_b, r.corr) for r in corr) == [(1, 2, 0.0), (2, 1, 0.0)]
    assert similarity.zero_variance_pairs(moments, 10).count() == 2


DUPLICATES = [(1, 10, 4.0), (1, 10, 2.0), (1, 20, 5.0), (2, 30, 3.0)]


def test_duplicate_ratings_pairings(spark):
    df = spark.createDataFrame(DUPLICATES, RATINGS)
    distinct = sorted(tuple(r) for r in corating.co_ratings(df, corating.DISTINCT_ITEMS).collect())
    assert distinct == sorted([(10, 20, 4.0, 5.0), (10, 20, 2.0, 5.0), (20, 10, 5.0, 4.0), (20, 10, 5.0, 2.0)])
    positional = sorted(tuple(r) for r in corating.co_ratings(df, corating.POSITIONAL).collect())
    assert positional == sorted(distinct + [(10, 10, 4.0, 2.0), (10, 10, 2.0, 4.0)])
    everything = corating.co_ratings(df, corating.ALL_ROWS).count()
    assert everything == 3 * 3 + 1


def test_exact_repeats_pair_with_each_other(spark):
    # Two identical rows of item 10 and one of item 20 for the same user.
    df = spark.createDataFrame([(1, 10, 4.0), (1, 10, 4.0), (1, 20, 5.0)], RATINGS)
    assert corating.co_ratings(df, corating.DISTINCT_ITEMS).count() == 4
    pos = sorted(tuple(r) for r in corating.co_ratings(df, corating.POSITIONAL).collect())
    assert pos.count((10, 10, 4.0, 4.0)) == 2
    m = {(r.item_a, r.item_b): r.n for r in corating.pair_moments(df, corating.POSITIONAL).collect()}
    assert m == {(10, 20): 2, (20, 10): 2, (10, 10): 2}


def test_nulls_are_ignored_by_pairing(spark):
    df = spark.createDataFrame([(1, 10, 4.0), (1, None, 2.0), (1, 20, None), (1, 30, 1.0)], RATINGS)
    assert sorted((r.item_a, r.item_b) for r in corating.co_ratings(df).collect()) == [(10, 30), (30, 10)]


# Made-up upload lines: well-formed, short, padded, non-numeric and junk.
LINES = [
    "1\t10\t4\t900",
    "2\t10\t5",
    "3\t10\t2\t902\tx",
    "4\t10\t3.5\t903",
    "u5\t10\t1\t904",
    "6\t10",
    "",
    "7\t10\t2\t905\r",
    " 8\t10\t2\t906",
    "9\t10\tNaN\t907",
    "99999999999999999999\t10\t1\t1",
]


def _lines(spark):
    rows = [("f", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_tokens(spark):
    # Delimiters are space, tab, LF, CR and form feed only.
    rows = [("the cat  The\tcat,",), ("",), (" the\fcat\r",), ("a\x0bb c\xa0d",), (None,)]
    counts = {r.word: r.n for r in word_counts(spark.createDataFrame(rows, "value string")).collect()}
    assert counts == {"the": 2, "cat": 2, "The": 1, "cat,": 1, "a\x0bb": 1, "c\xa0d": 1}
