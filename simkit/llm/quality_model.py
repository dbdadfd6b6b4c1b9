"""Document quality by logistic regression on hashed word n-grams.

Words and word pairs, and the same of their shapes (letters, digits and marks
without their identity), are hashed into a fixed number of weights. The model is
trained with follow-the-regularised-leader updates, which keep rare features at
exactly zero, on a bounded sample of labelled documents: each task streams its
part of the sample, and the tasks' weights are averaged. A score is the logistic
function of a sparse dot product.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simkit.llm.common import with_computed, words_of

BITS = 18
#: Distinct words whose hashes a task remembers before it starts anew.
REMEMBERED = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of a word and of its shape, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        shape = re.sub(rb"[a-z\x80-\xff]+", b"a", re.sub(rb"[A-Z]+", b"A", re.sub(rb"[0-9]+", b"0", word)))
        value = self[word] = crc32(word) << 32 | crc32(shape)
        return value


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Indexes of the weights that a whole text touches, repeats included; index 0 is always one of them.

    A word equal to the one before counts as a repeat mark, whatever it is.
    """
    words = words_of(text)
    both = np.fromiter(map(hashes.__getitem__, words), "uint64", len(words))
    both[1:][both[1:] == both[:-1]] = 1
    found = [np.zeros(1, "uint64")]
    for kind, part in enumerate((both >> np.uint64(32), both & np.uint64(0xFFFFFFFF))):
        single = (part + np.uint64(2 * kind + 1)) * _MIX
        found += [single, (single[:-1] ^ (single[1:] >> np.uint64(7))) * _MIX]
    return np.concatenate(found) >> np.uint64(64 - BITS)


@dataclass(frozen=True)
class Leader:
    """Settings of the updates: step size, its smoothing, and L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.005
    l2: float = 0.1
    passes: int = 3


def _weights(z: np.ndarray, n: np.ndarray, s: Leader) -> np.ndarray:
    return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))


def train(examples: list[tuple[np.ndarray, int]], settings: Leader = Leader()) -> np.ndarray:
    """Follow the regularised leader over (feature indexes, label) examples; the weights."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    packed = []
    for indexes, label in examples:
        at, count = np.unique(indexes, return_counts=True)
        packed.append((at, count / np.sqrt(np.square(count, dtype=float).sum()), label))
    for _ in range(settings.passes):
        for at, value, label in packed:
            w = _weights(z[at], n[at], settings)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / settings.alpha
            z[at] += slope - step * w
            n[at] += slope**2
    return _weights(z, n, settings)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000, tasks: int = 4, settings: Leader = Leader()) -> np.ndarray:
    """Train on at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad); null rows are left out.
    Returns the ``2**18`` averaged weights, all 0 without labelled documents.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    )

    def learn(frames):
        hashes, examples = WordHashes(), []
        for batch in frames:
            texts, marks = batch.column("text").to_pylist(), batch.column("quality").to_pylist()
            examples += [(features(t, hashes).astype("uint32"), y) for t, y in zip(texts, marks, strict=True)]
        if examples:
            weights = train(examples, settings).astype("float32").tobytes()
            yield pa.RecordBatch.from_pydict({"weights": [weights], "n": pa.array([len(examples)], "int64")})

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(tasks)
        .mapInArrow(learn, "weights binary, n long").collect()
    )
    total = sum(r.n for r in rows)
    return sum((np.frombuffer(r.weights, "float32") * (r.n / total) for r in rows), np.zeros(1 << BITS, "float32"))


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) to every document.

    Whole texts count. A null or empty text scores by the always-present
    feature alone. Only ``text`` is read, so repeated texts score alike.
    """
    shared, hashes = docs.sparkSession.sparkContext.broadcast(weights.astype("float32")), WordHashes()

    def judge(batch):
        w, out = shared.value, []
        for text in batch.column("text").to_pylist():
            at, count = np.unique(features(text, hashes), return_counts=True)
            out.append(float(w[at] @ count / np.sqrt(np.square(count, dtype=float).sum())))
        good = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        return [good, (good >= threshold).astype("int32")]

    return with_computed(docs, "score double, predicted int", judge, keep)
