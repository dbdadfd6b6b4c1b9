"""Repeated stretches, benchmark passages and whitening against plain versions on small, made-up rows."""

import random

import numpy as np
import pytest

from simkit.llm import decontamination, periodic_runs, whitening


def plain_runs(words):
    """All runs by comparing the words on every diagonal."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(12, 2 * q):
                found.setdefault((at, end + q), q)
            at = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def repetitive_texts(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while len(words) < rng.choice([0, 5, 12, 60, 300]):
            part = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([1, 2, 3, 6, 7, 8, 15, 16, 17, 33, 70]))]
            words += part * rng.choice([1, 1, 2, 3, 5]) + part[: rng.randrange(len(part))]
        yield " ".join(words)


def test_runs_match_all_diagonals(spark):
    texts = [None, "", " \t", "a", "one two " * 6, "One two " + "one two " * 5, "x " * 20_000, *repetitive_texts(400, 5)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts + texts[5:9])], "doc_id long, text string, n_words string")
    rows = periodic_runs.collapse(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = (texts + texts[5:9])[row["doc_id"]]
        words = (words or "").split()
        runs = [tuple(r) for r in row["runs"]]
        if len(words) < 10_000:
            assert runs == plain_runs(words), words
        else:
            assert runs == [(0, len(words), 1)]
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row["n_words"] == len(words)


def test_very_long_repetitive_text(spark):
    long = "again and " * 400_000 + " ".join(str(i) for i in range(200_000))
    row = periodic_runs.summary(spark.createDataFrame([(1, long)], "doc_id long, text string")).collect()[0]
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 0, 800_000, 2, 400_000_000)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert periodic_runs.summary(docs).count() == 0
    assert decontamination.find_passages(docs, items).count() == 0


def plain_passages(text, items):
    plain = lambda t: "".join(c.lower() if c.isascii() else c for c in "".join(c if not c.isascii() or c.isalnum() else " " for c in t or "")).split(" ")
    words, hit, ids = [w for w in plain(text) if w], set(), set()
    for item_id, item in items:
        item = [w for w in plain(item) if w]
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.update({str(item_id)} - {"None"})
    return len(words), sorted(hit), sorted(ids)


def test_passages_match_plain_search(spark):
    rng = random.Random(3)
    words = ["Été", "漢字", *"the of and to in a is that it for".split()]
    say = lambda n: " ".join(rng.choice(words) + rng.choice(["", ",", ".", "\n"]) for _ in range(n))
    items = [(i, say(rng.choice([1, 4, 7, 10, 11, 40]))) for i in range(2, 14)] + [(20, None), (21, "..."), (None, "an item without an id")]
    items += [items[3], (30, items[4][1])]
    texts = [None, "", "??", "An ITEM, without an id!", items[3][1][:-1]]
    for _ in range(150):
        item = (rng.choice(items)[1] or "").split()
        cut = rng.randrange(len(item) + 1)
        texts.append(f"{say(rng.randrange(12))} {' '.join(item[cut:]).upper()} {say(rng.randrange(12))} {' '.join(item[:cut])}")
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r["doc_id"], r["n_words"], [w for a, b in r["spans"] for w in range(a, b + 1)], r["items"]) for r in found.collect())
    assert got == sorted((i // 2, *plain_passages(t, items)) for i, t in enumerate(texts))
    assert any(r[2] for r in got) and any(not r[2] for r in got)


def test_every_shared_window_has_an_equal_fingerprint():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2**63, 500).astype("uint64")
    least, whole = decontamination.fingerprints(words)
    for start in range(0, 490, 7):
        other = np.r_[rng.integers(0, 2**63, 30).astype("uint64"), words[start : start + 10], words[:3]]
        a, b = decontamination.fingerprints(other)
        assert a[30] == least[start] and b[30] == whole[start]


def eigen(x, k):
    x = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    return x.mean(axis=0), values[::-1][:k], vectors[:, ::-1][:, :k]


@pytest.mark.parametrize("size", [3, 40, 90])
def test_whitening_matches_a_dense_solution(spark, size):
    rng = np.random.default_rng(size)
    x = np.floor(rng.standard_normal((600, size)) * np.linspace(20, 60, size)) + 1_000_000
    rows = [(i, [int(c) for c in v]) for i, v in enumerate(x)] + [(900, [int(c) for c in x[0]])] * 3
    odd = [(901, None), (902, []), (903, [1]), (904, [None] * size)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    mean, values, directions = eigen(x, 16)
    got = whitening.report(vectors).collect()
    k = min(16, size)
    assert len(got) == len(rows) * k and {r["n"] for r in got} == {600}
    exact = {i: sum((600 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0), strict=True)) for i, v in enumerate(x)}
    assert all(r["deviation"] == exact[r["vec_id"]] for r in got if r["vec_id"] < 600)
    assert max(r["identity_error"] for r in got) < 1e-9
    white = np.zeros((600, k))
    for r in got:
        if r["vec_id"] < 600:
            white[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert abs(r["explained"] * np.cov(x.T, bias=True).trace() / values[r["component"] - 1] - 1) < 1e-9
    want = (x - mean) @ directions / np.sqrt(values)
    want *= np.sign((want * white).sum(axis=0))
    assert np.abs(white - want).max() < 1e-8


def test_whitening_without_variance_or_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert whitening.report(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitening.report(spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], schema)).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], schema)
    assert {r["component"] for r in whitening.report(line).collect()} == {1}
