"""Quality rules by labelling lines: content or boilerplate.

A linear-chain conditional random field reads a document as a sequence of
lines. Each line has a few yes/no features (:data:`FEATURES`); weights for them
and for staying in or changing a label are fitted on lines of documents whose
quality is known, each line taking its document's label. Besides whole documents,
the field sees good and bad ones woven together, so it learns how often a label
changes and finds boilerplate inside a good document. Viterbi decoding then
labels every line of every document, and the share of words in content lines
decides whether the document stays.
"""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simkit.llm.common import with_computed

SYMBOLS = b"#*$%&|<>"
#: Yes/no features of a line, in the order of their bits.
FEATURES = (
    "always", "some symbols", "many symbols", "many exclamation marks", "upper case", "seen before",
    "few different words", "no closing mark", "under four words", "many digits", "address",
)
#: Lines in a row that one training sequence holds.
SEGMENT = 32


@dataclass(frozen=True)
class LineModel:
    """Weights of content against boilerplate per feature, and of label pairs (from, to; 0 boilerplate)."""

    weights: tuple[float, ...]
    pairs: tuple[tuple[float, float], tuple[float, float]]

    def scores(self) -> list[float]:
        """The summed weights of every combination of features."""
        masks = np.arange(1 << len(FEATURES))[:, None] >> np.arange(len(FEATURES)) & 1
        return (masks @ np.array(self.weights)).tolist()


def line_features(text: str | None) -> tuple[list[int], list[int]]:
    """Feature bits and number of words of each line that has a word."""
    masks, sizes, seen = [], [], set()
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, k = len(line), len(words)
        symbols = n - len(line.translate(None, SYMBOLS))
        digits = n - len(line.translate(None, b"0123456789"))
        checks = (
            True, symbols * 100 > n, symbols * 20 > n, line.count(b"!") * 50 > n, line.isupper(), line in seen,
            k > 7 and len(set(words)) * 2 < k, words[-1][-1:] not in b".!?:;\"')", k < 4, digits * 5 > n,
            b"://" in line or b"www." in line,
        )
        masks.append(sum(1 << i for i, on in enumerate(checks) if on))
        sizes.append(k)
        seen.add(line)
    return masks, sizes


def content_lines(masks: list[int], scores: list[float], pairs) -> list[bool]:
    """The likeliest labels of a document's lines (Viterbi); true is content. Ties go to content."""
    if not masks:
        return []
    (bb, bc), (cb, cc) = pairs
    bad, good, back = 0.0, scores[masks[0]], []
    for mask in masks[1:]:
        from_bad, from_good = good + cb < bad + bb, good + cc < bad + bc
        back.append((from_bad, from_good))
        bad, good = (bad + bb if from_bad else good + cb), (bad + bc if from_good else good + cc) + scores[mask]
    labels = [good >= bad]
    for from_bad, from_good in reversed(back):
        labels.append(not (from_good if labels[-1] else from_bad))
    return labels[::-1]


def _marginals(scores: np.ndarray, real: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of content per line, and expected label pairs summed over all sequences (rows)."""
    n, length = scores.shape
    local = np.stack([np.zeros_like(scores), scores], axis=2)
    forward, backward = np.zeros((length, n, 2)), np.zeros((length, n, 2))
    forward[0] = local[:, 0]
    for t in range(1, length):
        step = np.logaddexp(*(forward[t - 1][:, i, None] + pairs[i] for i in (0, 1))) + local[:, t]
        forward[t] = np.where(real[:, t, None], step, forward[t - 1])
    for t in range(length - 2, -1, -1):
        after = backward[t + 1] + local[:, t + 1]
        step = np.logaddexp(*(after[:, j, None] + pairs[:, j] for j in (0, 1)))
        backward[t] = np.where(real[:, t + 1, None], step, backward[t + 1])
    total = np.logaddexp(forward[-1][:, 0], forward[-1][:, 1])
    content = np.exp(forward[:, :, 1] + backward[:, :, 1] - total).T
    expected = np.zeros((2, 2))
    for i in (0, 1):
        for j in (0, 1):
            log = forward[:-1, :, i] + pairs[i, j] + (local[:, 1:, j].T + backward[1:, :, j]) - total
            expected[i, j] = np.exp(log)[real[:, 1:].T].sum()
    return content, expected


def woven(good: list[list[int]], bad: list[list[int]], seed: int = 0) -> list[tuple[list[int], list[bool]]]:
    """Weave lines of each good document with those of a bad one, in turns of 2 to 12 lines.

    The shorter list of documents is used over again; without one of them there is
    nothing to weave. What one document has left when the other ends is left out,
    but for the turn that is next.
    """
    rng, out = random.Random(seed), []
    for i in range(max(len(good), len(bad)) if good and bad else 0):
        pair, at, label = (bad[i % len(bad)], good[i % len(good)]), [0, 0], i % 2
        masks: list[int] = []
        labels: list[bool] = []
        while at[label] < len(pair[label]):
            turn = pair[label][at[label] : at[label] + rng.randint(2, 12)]
            masks += turn
            labels += [label == 1] * len(turn)
            at[label] += len(turn)
            label = 1 - label
        out.append((masks, labels))
    return out


def fit(sequences: list[tuple[list[int], list[bool]]], rounds: int = 100, rate: float = 0.2, decay: float = 1e-3) -> LineModel:
    """Fit the field by gradient ascent on the penalised log-likelihood.

    ``sequences`` holds the feature bits and the labels of consecutive lines. With
    no examples of one of the labels all weights are 0, and every line counts
    as content.
    """
    cut = [(m[i : i + SEGMENT], good[i : i + SEGMENT]) for m, good in sequences for i in range(0, len(m), SEGMENT)]
    weights, pairs = np.zeros(len(FEATURES)), np.zeros((2, 2))
    if len({label for _, good in cut for label in good}) == 2:
        masks, real, good = (np.zeros((len(cut), SEGMENT), kind) for kind in ("int64", bool, bool))
        for row, (m, g) in enumerate(cut):
            masks[row, : len(m)], real[row, : len(m)], good[row, : len(m)] = m, True, g
        bits = (masks[:, :, None] >> np.arange(len(FEATURES)) & 1) * real[:, :, None].astype("float32")
        lines, steps = real.sum(), np.zeros(len(FEATURES) + 4)
        observed = np.bincount((2 * good[:, :-1] + good[:, 1:])[real[:, 1:]], minlength=4).reshape(2, 2)
        for _ in range(rounds):
            content, expected = _marginals(bits @ weights, real, pairs)
            slope = np.einsum("sl,slf->f", (good - content) * real, bits)
            slope = np.r_[slope, (observed - expected).ravel()] / lines - decay * np.r_[weights, pairs.ravel()]
            steps += slope**2
            move = rate * slope / np.sqrt(steps + 1e-12)
            weights, pairs = weights + move[:-4], pairs + move[-4:].reshape(2, 2)
    return LineModel(tuple(weights.tolist()), tuple(map(tuple, pairs.tolist())))


def fit_from(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> LineModel:
    """Fit on at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad; null rows are left out).
    Only feature bits of the sample's lines reach the driver.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    )
    rows = with_computed(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
        "masks array<int>",
        lambda b: [[line_features(t)[0] for t in b.column("text").to_pylist()]],
        keep=["doc_id", "quality"],
    )
    found = sorted((r.doc_id, r.quality, r.masks) for r in rows.collect())
    good, bad = ([masks for _, quality, masks in found if quality == q] for q in (1, 0))
    whole = [(masks, [q] * len(masks)) for q, lines in ((True, good), (False, bad)) for masks in lines]
    return fit(whole + woven(good, bad))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, words in repeated three-word windows."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    seen: set[bytes] = set()
    again = 0
    for line in raw.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    inside = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                inside += i + 3 - max(i, end)
                end = i + 3
    return len(words), len(b"".join(words).decode()), len(raw) - len(raw.translate(None, SYMBOLS)), again, inside


def label_documents(docs: DataFrame, model: LineModel, least_content: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Count each whole text's words and repeats, label its lines and decide whether it stays.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``content_share`` (words in content lines among all words, 0 without words),
    ``base_failed`` (under 50 words, or over half of them in repeated windows)
    and ``kept``: the base rules passed and the content share is at least
    ``least_content``. Null and empty texts have no words and fail. Each row is
    judged on its own, so repeated rows agree.
    """
    scores = model.scores()

    def judge(batch):
        rows = []
        for text in batch.column("text").to_pylist():
            counts = text_counts(text)
            masks, sizes = line_features(text)
            content = sum(n for n, good in zip(sizes, content_lines(masks, scores, model.pairs), strict=True) if good)
            share = content / counts[0] if counts[0] else 0.0
            failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
            rows.append((*counts, share, failed, not failed and share >= least_content))
        return [list(column) for column in zip(*rows, strict=True)]

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "content_share double, base_failed boolean, kept boolean"
    )
    return with_computed(docs, fields, judge, keep)
