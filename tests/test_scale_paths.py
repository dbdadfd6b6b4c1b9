"""The code paths that only large inputs take, exercised on small ones."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from simkit.operators import corating, neighbors
from simkit.plans import  storage
from simkit.sources import tables
from support import data_dir


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_blocked_join_equals_plain_join_on_real_data(spark):
    # A block size of 8 turns most users of the sample data into "heavy"
    # users split over many blocks, as the largest users are in production.
    r = tables.ratings(spark, data_dir("sf0.001"))
    plain = corating.pair_moments(r)
    blocked = corating.pair_moments(r, block_rows=8)
    assert _sorted_rows(blocked) == _sorted_rows(plain)
    heavy = corating.blocked_groups(corating.rating_groups(r), 8).where("nb > 1").count()
    assert heavy > 0


def test_blocked_rows_equal_plain_rows_on_real_data(spark):
    r = tables.ratings(spark, data_dir("sf0.001"))
    for mode in (corating.POSITIONAL, corating.ALL_ROWS):
        assert corating.co_ratings(r, mode, block_rows=8).count() == corating.co_ratings(r, mode).count()


def test_join_hint_does_not_change_results(spark):
    r = tables.ratings(spark, data_dir("sf0.001"))
    groups = corating.rating_groups(r)
    merge = corating.group_pairs(groups, half=True, join_hint="merge").count()
    auto = corating.group_pairs(groups, half=True, join_hint="auto").count()
    assert merge == auto


def _components(edges):
    parent = {}

    def find(v):
        while parent.setdefault(v, v) != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(7)
    chain = [(i, i + 1) for i in range(100, 160)]
    rand = [(rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(40)]
    edges = chain + rand + [(5, 5)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.item_id: r.cluster_id for r in neighbors.connected_components(df).collect()}
    want = {v: c for v, c in _components([e for e in edges if e[0] != e[1]]).items()}
    assert got == want


def test_top_k_keeps_only_k_per_item_with_ties_by_id(spark):
    rows = [(1, b, 0.5, 10) for b in range(2, 30)] + [(2, 1, 0.9, 10)]
    corr = spark.createDataFrame(rows, "item_a long, item_b long, corr double, n long")
    top = neighbors.top_k(corr, 3).where(F.col("item_id") == 1).collect()
    assert [(r.rank, r.neighbor_id) for r in top] == [(1, 2), (2, 3), (3, 4)]


def test_replicated_join_only_below_the_broadcast_threshold(spark):
    r = tables.ratings(spark, data_dir("sf0.001"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    try:
        for limit, join in (("1g", "BroadcastHashJoin"), ("-1", "SortMergeJoin")):
            spark.conf.set(threshold, limit)
            df = corating.co_ratings(r, corating.ALL_ROWS, join_hint="auto")
            assert join in df._jdf.queryExecution().executedPlan().toString()
            assert df.count() == corating.co_ratings(r, corating.ALL_ROWS).count()
    finally:
        spark.conf.set(threshold, before)


def test_many_identical_rows_are_paired_without_one_huge_array(spark):
    r = spark.range(50_000).selectExpr("1L AS user_id", "7L AS item_id", "3.0D AS rating")
    first = corating.co_ratings(r, corating.POSITIONAL).limit(5).collect()
    assert [tuple(x) for x in first] == [(7, 7, 3.0, 3.0)] * 5


def test_co_ratings_of_a_pair_are_summed_without_shuffling_partial_sums(spark):
    plan = corating.pair_moments(tables.ratings(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert keys and not [k for k in keys if k.startswith("a#") and ", b#" in k]


def test_values_that_do_not_fit_the_small_lists_are_paired_exactly(spark):
    rows = [(1, 5, 3.7), (1, 2**40, 1e9), (1, -(2**33), -0.25), (2, 5, 4.5), (2, 6, 2.0), (2, 6, 2.0)]
    r = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    got = _sorted_rows(corating.canonical_co_ratings(r).select("a", "b", "w", "x", "y"))
    assert got == [
        (-(2**33), 5, 1, -0.25, 3.7), (-(2**33), 2**40, 1, -0.25, 1e9), (5, 6, 2, 4.5, 2.0), (5, 2**40, 1, 3.7, 1e9),
    ]


def _shuffle_keys(df):
    """The column names of every hash partitioning in a plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#\d+", line.split("hashpartitioning(")[1].split(")")[0]) for line in plan.splitlines() if "hashpartitioning(" in line]


def test_merged_bags_are_shuffled_whole(spark):
    keys = _shuffle_keys(storage.pair_bags_merge(spark, data_dir("sf0.001")))
    assert keys and not [k for k in keys if "rating_a" in k]


def test_recommendation_scores_are_added_up_in_the_users_task(spark):
    r = tables.ratings(spark, data_dir("sf0.001"))
    similar = spark.createDataFrame([(1, 2, 0.5)], "item_id long, neighbor_id long, corr double")
    keys = _shuffle_keys(neighbors.recommend(r, similar))
    # Only the ratings themselves, before any score is made.
    assert keys.count(["user_id", "item_id"]) == 1


def test_fresh_sums_are_merged_with_stored_ones_where_they_lie(spark):
    keys = _shuffle_keys(storage.most_similar_items_merged(spark, data_dir("sf0.001")))
    assert keys and ["item_a", "item_b"] not in keys and ["a", "b"] not in keys


def _few_ratings(spark):
    return spark.createDataFrame([(u, i, float((u * i) % 5)) for u in range(9) for i in range(u)], "user_id long, item_id long, rating double")


def test_each_users_list_is_made_once(spark):
    keys = _shuffle_keys(corating.pair_moments(_few_ratings(spark)))
    assert keys.count(["user_id"]) == 1
