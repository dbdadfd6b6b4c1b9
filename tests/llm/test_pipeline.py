"""All stages of the corpus pipeline on small, made-up documents with odd rows among them."""

import random

import corpus_pipeline


def test_every_stage_on_odd_rows(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda: "\n".join(" ".join(rng.choice("river mill stone of the and old water near was".split()) + str(rng.randrange(300)) for _ in range(20)) for _ in range(5))
    texts = [prose() for _ in range(60)]
    copied = "Short line\n" + prose()
    junk = ["BUY NOW!!! $$$ " * 30 for _ in range(20)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts + [copied] * 3 + junk)]
    rows += [(200, None, None, None, None), (201, "", "en", "s1", 0)]
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, docs).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 63), 0) for i in range(83)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in kept.collect()}
    assert set(left["quality rules"]) == set(range(63))
    # Of three equal documents the last one stays whole, and the short line of the others doesn't stay for them.
    assert {i for i in left["line dedup"] if i >= 60} == {62} and left["line dedup"][62] == copied
    assert set(left["near copies"]) == set(left["line dedup"])

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(left["near copies"]) and sum(r.length for r in packed) > 5000


def test_empty_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
