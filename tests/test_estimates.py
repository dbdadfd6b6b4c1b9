"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from simkit.plans import estimates
from support import data_dir, duckdb_rows


def test_item_raters_within_bounds(spark):
    folder = data_dir("sf0.01")
    got = {r.item_id: r.raters for r in estimates.item_raters_approx(spark, folder).collect()}
    exact = dict(
        duckdb_rows(
            "SELECT item_id, count(DISTINCT user_id) FROM ratings "
            "WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY item_id",
            folder,
        )
    )
    assert set(got) == set(exact)
    errors = [abs(got[i] - exact[i]) / exact[i] for i in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_history_quantiles_are_actual_lengths_of_the_right_rank(spark):
    folder = data_dir("sf0.01")
    d = sorted(
        x for (x,) in duckdb_rows(
            "SELECT count(*) FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id", folder
        )
    )
    users = len(d)
    for r in estimates.history_length_quantiles(spark, folder).collect():
        assert r.d_q in d
        lo = sum(x < r.d_q for x in d)
        hi = sum(x <= r.d_q for x in d)
        target = r.q * users
        assert lo - 0.001 * users - 1 <= target <= hi + 0.001 * users + 1


def test_heavy_hitters_meet_the_thresholds(spark):
    folder = data_dir("sf0.01")
    exact = dict(
        duckdb_rows(
            "SELECT word, count(*) FROM (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS word "
            "FROM text_lines) GROUP BY word",
            folder,
        )
    )
    total = sum(exact.values())
    got = {r.word: r.n for r in estimates.word_heavy_hitters(spark, folder).collect()}
    for word, c in exact.items():
        if c >= 0.001 * total:
            assert word in got
        if c < 0.0009 * total:
            assert word not in got
    for word, n in got.items():
        assert abs(n - exact[word]) <= 0.0001 * total


def test_frequent_words_are_found_among_more_words_than_are_tracked(spark):
    rare = spark.range(200_000).selectExpr("concat('w', id) AS word")
    common = spark.range(5_000).selectExpr("concat('common', id % 5) AS word")
    got = {r.word: r.n for r in estimates.frequent_words(rare.unionByName(common).repartition(8), 20_000).collect()}
    assert set(got) == {f"common{i}" for i in range(5)}
    assert all(abs(n - 1_000) <= 205_000 * 3.5 / 20_000 for n in got.values())


def test_sampled_correlations_cover_supported_pairs(spark):
    folder = data_dir("sf0.01")
    approx = estimates.item_correlations_approx(spark, folder).collect()
    assert approx
    assert all(-1.0 <= r.corr <= 1.0 and r.n >= 10 and r.n_sampled >= 1 for r in approx)


def test_sampled_correlations_track_the_exact_ones(spark):
    from simkit.plans import similarity

    folder = data_dir("sf0.01")
    exact = {(r.item_a, r.item_b): (r.corr, r.n) for r in similarity.item_correlations(spark, folder).collect()}
    approx = estimates.item_correlations_approx(spark, folder).collect()
    well_sampled = [r for r in approx if r.n_sampled >= 100 and (r.item_a, r.item_b) in exact]
    assert len(well_sampled) >= 100
    errors = sorted(abs(r.corr - exact[(r.item_a, r.item_b)][0]) for r in well_sampled)
    assert errors[len(errors) // 2] <= 0.1
    support_errors = sorted(abs(r.n - exact[(r.item_a, r.item_b)][1]) / exact[(r.item_a, r.item_b)][1] for r in well_sampled)
    assert support_errors[len(support_errors) // 2] <= 0.25
