import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from simkit.llm import embedding_dedup, line_dedup, simhash


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _components(ids, near):
    label = np.array(ids)
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            return label.tolist()
        label = new


def test_repeated_lines_stay_in_the_last_document(docs):
    rows, holders = docs.collect(), defaultdict(set)
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    for r in rows:
        for line in (r.text or "").split("\n"):
            if r.doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(r.doc_id)
    expected = Counter()
    for r in rows:
        lines = (r.text or "").split("\n")
        gone = [r.doc_id is not None and len(holders[key(x)]) >= 3 and r.doc_id != max(holders[key(x)]) for x in lines]
        expected[r.doc_id, len(lines), sum(gone), "\n".join(x for x, g in zip(lines, gone, strict=True) if not g)] += 1
    got = line_dedup.keep_bitmaps(docs).select("doc_id", "n_lines", "n_dropped", line_dedup.kept_text())
    assert sum(k[2] for k in expected) == 2
    assert Counter(map(tuple, got.collect())) == expected
    assert line_dedup.keep_bitmaps(docs.limit(0)).count() == 0


def test_near_fingerprints_are_all_linked(spark, docs, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 8)  # makes small buckets divide
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 40, "uint64").repeat(10)
    for _ in range(3):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints), "uint64")
    prints = np.unique(prints)
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 3) for p in prints]
    expected, label = _components(range(len(prints)), near), np.arange(len(prints))
    links = [pair for one, other in simhash.near_prints(prints) for pair in zip(one, other, strict=True)]
    assert all(expected[a] == expected[b] for a, b in links)
    for _ in prints:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label.tolist() == expected


def test_fingerprints_and_groups(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    one = xxhash.xxh64_intdigest("no id here", 42)
    assert int(got[None].fingerprint, 16) == one
    assert [got[i].fingerprint for i in (0, 1, 2)] == ["0" * 16] * 3
    assert [got[i].component_id for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 3, 3]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_embedding_links_have_the_wanted_recall(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 32)).repeat(4, axis=0)
    vectors = base + rng.standard_normal(base.shape) * 0.2
    vectors[1] = vectors[0] * 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, [])]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum() > 100
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "HELD", 40)
    rng = np.random.default_rng(5)
    vectors = np.r_[rng.standard_normal(32) + rng.standard_normal((400, 32)) * 0.05, rng.standard_normal((200, 32))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(links.tolist())) and links.max() == 399
    assert {r.component_id for r in got if r.vec_id < 400} == {0}
    members = spark.range(400).selectExpr("id", "0 as table", "7L as bucket")
    pairs = embedding_dedup.part_pairs(members, spark.createDataFrame([(0, 7, 400)], "table int, bucket long, size long"))
    sizes = [r["count"] for r in pairs.groupBy("low", "high").count().collect()]
    assert len(sizes) == 55 and max(sizes) < 160


def test_a_line_over_many_partitions_stays_in_the_last_document_only(spark):
    """One line fills several ranges; it stands several times in some documents."""
    common, before = "a line that nearly all documents share", spark.conf.get("spark.sql.shuffle.partitions")
    rows = [(i - 300, "\n".join([f"line of document {i} alone", *[common] * (i % 3), "short"])) for i in range(600)]
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 16)
        got = line_dedup.dropped_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    keeper = max(i for i, text in rows if common in text)
    expected = {i: [at for at, line in enumerate(text.split("\n")) if line == common] for i, text in rows if i != keeper}
    assert {r.doc_id: r.dropped for r in got} == {i: at for i, at in expected.items() if at}
