import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from simkit.llm import language_model, licenses, line_labels, mixing, quality_model

GOOD = "The {} of the river ran past the old mill and the {} beyond it.\nNobody had seen it so low."
BAD = "BUY!! {} NOW!!\nBUY!! {} NOW!!\n*** $$$ {} ***"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _labelled(spark, start, n):
    """Made-up prose and made-up advertising, with their quality."""
    rows = [(i, (GOOD if i % 2 else BAD).replace("{}", f"w{i}") * 5, i % 2) for i in range(start, start + n)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_phrases_stand_word_by_word(docs):
    word, expected = re.compile(licenses.WORD), Counter()
    for r in docs.collect():
        words, starts, labels = word.findall(_lower(r.text)), [], set()
        for label, phrase in licenses.PHRASES.items():
            p = phrase.split()
            found = [i for i in range(len(words)) if words[i : i + len(p)] == p]
            starts += found
            labels |= {label} if found else set()
        expected[r.doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))] += 1
    assert Counter(tuple(r)[:6] for r in licenses.scan(docs).collect()) == expected


def test_notice_with_a_word_added_is_found(spark):
    text = "x y Licensed under the very Apache License, Version 2.0 z"
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.base_labels, row.n_base) == ("apache-2.0", "", 0) and 0.8 <= row.score <= 1


def test_licences_are_known_by_their_names(spark):
    expected = {
        "Licensed under the MIT License": "mit", "Dual use: an MIT licence applies.": "mit",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc", "(c) me, CC-BY-SA 3.0": "cc-by,cc-by-sa",
        "CC BY-NC-ND": "cc-by,cc-by-nc,cc-by-nc-nd", "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "Distributed under the Apache License 2.0.": "apache-2.0", "under the Apache License, Version 1.1": "",
        "You may use it under the Mozilla Public License, version 2.0": "mpl-2.0", "Licensed under CC BY 4.0": "cc-by",
        "A licence to fish, with permission of MIT": "",
    }
    rows = licenses.scan(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).collect()
    texts = list(expected)
    assert {texts[r.doc_id]: r.labels for r in rows} == expected
    assert all((r.score == 1) == (r.labels != "") for r in rows)


def test_licence_text_with_words_added_and_left_out_is_found(spark):
    words = licenses.NOTICES["isc-text"][0].split()
    changed = words[:20] + ["and", "gladly"] + words[20:60] + words[62:90] + ["however"] + words[90:]
    scattered = [w for i in range(0, len(words), 9) for w in words[i : i + 9][::-1]]
    rows = [(1, "(c) me " + " ".join(changed)), (2, " ".join(scattered)), (3, " ".join(words[:60]))]
    found = {r.doc_id: r.labels for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "isc-text", 2: "", 3: ""}


def test_licence_at_the_end_of_a_very_long_text(spark):
    text = "word " * 500_000 + "All rights reserved. MIT License"
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_base, row.first_word, row.labels) == (500_005, 1, 500_000, "mit,reserved")


def test_mix_meets_its_targets(docs):
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    words = mixing.repeated(mixed).agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(r.taken for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_targets_are_clamped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100)], "source_key string, source_size long")
    got = {r.source_key: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 20 and math.isclose(got["b"], 295 * 2 / 3) and math.isclose(got["c"], 295 / 3)


def test_language_model_counts_and_beats_single_words(spark, docs):
    got = language_model.score(docs, F.col("doc_id") % 2 == 1).collect()
    tokens = {r.doc_id: _lower(r.text).encode().split() + [b"\n"] for r in docs.collect()}
    counts = Counter(t for r in docs.collect() if (r.doc_id or 0) % 2 for t in tokens[r.doc_id])
    total = sum(counts.values())
    for r in got:
        plain = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)
        assert r.n_known == sum(t in counts for t in tokens[r.doc_id])
        assert math.isclose(r.base_score, plain, rel_tol=1e-9, abs_tol=1e-9) and r.score < 0
    texts = language_model.score(_labelled(spark, 0, 200), F.col("doc_id") % 5 > 0).where(~F.col("trained"))
    plain, model = texts.agg(F.sum("base_score"), F.sum("score")).first()
    assert model > plain


def test_scores_do_not_depend_on_the_number_of_shards(spark):
    """Made-up texts with a few very common words, which only some shards hold."""
    rng, before = random.Random(6), spark.conf.get("spark.sql.shuffle.partitions")
    texts = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(100))) for i in range(300)]
    docs, sums = spark.createDataFrame(texts, "doc_id long, text string"), []
    try:
        for partitions in (1, 12):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            sums.append(language_model.score(docs, F.col("doc_id") % 5 > 0).where(~F.col("trained")).agg(F.sum("score")).first()[0])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert math.isclose(*sums, rel_tol=3e-4)


def test_quality_of_documents_not_seen(spark):
    train, test = _labelled(spark, 0, 200), _labelled(spark, 1000, 60)
    weights = quality_model.fit(train.drop("quality"), train.drop("text"))
    scored = quality_model.score(test, weights)
    assert scored.where("predicted = quality and score between 0 and 1").count() == 60
    model = line_labels.fit_from(train.drop("quality"), train.drop("text"))
    labelled = line_labels.label_documents(test, model)
    assert labelled.where("(content_share >= 0.5) = (quality = 1)").count() == 60


def test_text_counts():
    assert line_labels.text_counts(None) == (0, 0, 0, 0, 0)
    assert line_labels.text_counts("a b c a b c\n#é\n#é\n\n") == (8, 10, 2, 1, 6)


def test_odd_texts_get_a_verdict(docs):
    weights = quality_model.fit(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert quality_model.score(docs, weights).where("score = 0.5 and predicted = 1").count() == docs.count()
    model = line_labels.fit([])
    rows = {r.doc_id: r for r in line_labels.label_documents(docs, model).collect()}
    assert rows[0].base_failed and not rows[0].kept and rows[9].n_repeat_words == 5000
