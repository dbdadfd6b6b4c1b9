"""Line labels: the decoder against all labellings, and boilerplate inside real content."""

import itertools
import random

from simkit.llm import line_labels


def test_decoder_finds_the_best_of_all_labellings():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.uniform(-2, 2) for _ in range(8)]
        pairs = [[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)]
        masks = [rng.randrange(8) for _ in range(rng.randint(1, 8))]

        def total(labels, masks=masks, scores=scores, pairs=pairs):
            return sum(scores[m] for m, on in zip(masks, labels, strict=True) if on) + sum(
                pairs[a][b] for a, b in itertools.pairwise(labels)
            )

        best = max(itertools.product((0, 1), repeat=len(masks)), key=total)
        assert line_labels.content_lines(masks, scores, pairs) == [bool(x) for x in best]
    assert line_labels.content_lines([], [], pairs) == []


def test_boilerplate_around_and_inside_content_is_marked(spark):
    """The prose and the site menus are made up for this test."""
    prose = [f"The {w} of the river ran past the old mill and nobody had seen it so low." for w in "abcdefghijkl"]
    menu = ["HOME | SHOP | CART", "BUY NOW!!! $$$", "Click here | Log in", "*** SALE ***", "SHARE | PRINT | MAIL"]
    rows = [(i, "\n".join(prose[i % 5 :] if i % 2 else menu * 2), i % 2) for i in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_labels.fit_from(labelled.drop("quality"), labelled.drop("text"))
    page = menu + prose[:6] + menu[::-1] + prose[6:] + menu
    masks, sizes = line_labels.line_features("\n".join(page))
    found = line_labels.content_lines(masks, model.scores(), model.pairs)
    assert found == [line in prose for line in page]
    row = line_labels.label_documents(spark.createDataFrame([(1, "\n".join(page))], "doc_id long, text string"), model).first()
    share = sum(n for n, good in zip(sizes, found, strict=True) if good) / sum(sizes)
    assert row.content_share == share and row.kept == (share >= 0.5 and not row.base_failed)


def test_woven_documents_change_label_and_keep_their_lines():
    good, bad = [list(range(100, 130)), [7]], [list(range(40))]
    out = line_labels.woven(good, bad)
    assert len(out) == 2 and {True, False} == set(out[0][1])
    for masks, labels in out:
        for wanted, source in ((True, good), (False, bad)):
            own = [m for m, label in zip(masks, labels, strict=True) if label == wanted]
            assert any(own == lines[: len(own)] for lines in source)
    assert line_labels.woven(good, []) == line_labels.woven([], bad) == line_labels.woven([[]], [[]])[1:] == []
