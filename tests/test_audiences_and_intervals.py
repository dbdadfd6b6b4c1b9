"""Overlapping audiences, correlation intervals and the word index match plain versions on small rows."""

from __future__ import annotations

import random

import numpy as np

from simkit.jobs import word_index
from simkit.operators import audiences

RATINGS = "user_id long, item_id long, rating double"


def test_audiences_match_all_pairs(spark):
    rng = random.Random(5)
    groups = [rng.sample(range(3000), 200) for _ in range(12)]
    rows = [(u, i, float(rng.randint(1, 5))) for i in range(150) for u in rng.sample(groups[i % 12], rng.randint(3, 150))]
    rows += [(-1, i, 3.0) for i in range(150)]  # one user who rated everything
    users = {i: {r[0] for r in rows if r[1] == i} for i in range(150)}
    want = {(a, b): len(users[a] & users[b]) for a in users for b in users if a < b}
    want = {k: (c, c / len(users[k[0]] | users[k[1]])) for k, c in want.items() if 20 * c >= len(users[k[0]] | users[k[1]])}
    odd = [*rows[:9], (None, 1, 2.0), (7, None, 2.0), (2999, 1, None)]
    found = audiences.similar_audiences(spark.createDataFrame(rows + odd, RATINGS)).collect()
    got = {(r["item_a"], r["item_b"]): (r["common"], r["overlap"]) for r in found}
    assert len(got) == len(found) >= 0.9 * len(want)
    assert all(want[k] == v for k, v in got.items())
    assert audiences.similar_audiences(spark.createDataFrame([], RATINGS)).count() == 0


def test_large_audiences_are_compared_in_parts(spark, monkeypatch):
    rows = spark.range(900).selectExpr("id user_id", "explode(array(1L, 2L, 3L)) item_id", "1D rating").where("item_id < 3 or user_id < 450")
    monkeypatch.setattr(audiences, "PART_USERS", 100)
    got = {(r["item_a"], r["item_b"]): r["common"] for r in audiences.similar_audiences(rows).collect()}
    assert got == {(1, 2): 900, (1, 3): 450, (2, 3): 450}


def test_index_finds_lines_of_a_word(spark, scratch):
    lines = [("a", 1, "to be or not to be"), ("a", 2, ""), ("a", 7, "be"), ("b", 1, "Be be"), ("b", 2, None)]
    word_index.build(spark.createDataFrame(lines, "path string, line_no long, value string"), f"{scratch}/index")
    found = word_index.look_up(spark, f"{scratch}/index", "be")
    assert [tuple(r) for r in found.collect()] == [("be", "a", 3, [1, 7])]
    assert "EqualTo(word,be)" in found._jdf.queryExecution().toString()
    assert word_index.look_up(spark, f"{scratch}/index", "none").count() == 0
