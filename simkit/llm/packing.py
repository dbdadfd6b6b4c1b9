"""Pack documents into training windows beside their lexical neighbours.

Documents are encoded once. An order that puts similar documents close to each
other cuts them into shards of bounded size, each of which gets an inverted BM25
index over its token ids; how common a token is, and how long documents are,
is counted over all documents. In a shard, the first unused document seeds a
window, and its best unused neighbours fill it. The neighbour that doesn't fit
is cut and seeds the next window, so windows have no padding. What is left at
the end of a task makes windows whose lengths are powers of two.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from simkit.llm.common import in_slices, stored
from simkit.llm.tokens import worker_encoder

#: Tokens of one index. A task works through as many shards as it has rows for.
SHARD = 2_000_000
K1, B = 1.2, 0.75
#: Neighbours that are put in order at first.
FEW = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _sketches(ids: np.ndarray) -> tuple[int, int]:
    """Least hashes of the distinct tokens and of the token triples: equal for many similar texts."""
    mixed = (ids.astype("uint64") + np.uint64(1)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    triples = (mixed[:-2] ^ mixed[1:-1] * np.uint64(3) ^ mixed[2:] * np.uint64(7)) * _MIX if len(ids) > 2 else mixed
    # The least of many hashes is small: hashed once more, long texts don't crowd at the front of the order.
    least = np.array([mixed.min(), triples.min()]) * _MIX
    return tuple(((least ^ (least >> np.uint64(32))) * _MIX >> np.uint64(1)).tolist())


def token_table(docs: DataFrame, tokenizer: str, end: int = 2) -> DataFrame:
    """Encode all texts once: ``doc_id, ids`` (binary, 32-bit), ``near, nearer`` to order them by.

    Every task adds a row without ids, whose ``seen`` holds its number of
    documents, that of their tokens, and for each token id in how many documents it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("ids binary, near long, nearer long, seen binary")])
    types = to_arrow_schema(schema)

    def encode(batches):
        encoder, seen, totals = worker_encoder(shared.value), np.zeros(1, "int64"), np.zeros(2, "int64")
        for batch in in_slices(batches):
            coded = encoder.encode(batch.column("text").to_pylist(), end)
            sketches = []
            for ids in coded:
                ids = np.frombuffer(ids, "<u4")
                distinct = np.unique(ids)
                if distinct[-1] >= len(seen):
                    seen = np.pad(seen, (0, int(distinct[-1]) + 1 - len(seen)))
                seen[distinct] += 1
                totals += 1, len(ids)
                sketches.append(_sketches(ids))
            near, nearer = zip(*sketches, strict=True)
            columns = [batch.column("doc_id"), coded, near, nearer, [None] * len(coded)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t.type) for c, t in zip(columns, types, strict=True)], types.names)
        if totals[0]:
            yield pa.RecordBatch.from_pylist([{"seen": np.r_[totals, seen].tobytes()}], types)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def token_statistics(tokens: DataFrame) -> tuple[np.ndarray, int, float]:
    """Documents per token id, number of documents and their mean length. Bounded by the vocabulary."""

    def count(batches):
        total = np.zeros(2, "int64")
        for batch in in_slices(batches):
            for seen in batch.column("seen").to_pylist():
                seen = np.frombuffer(seen, "int64")
                total = np.pad(total, (0, max(0, len(seen) - len(total))))
                total[: len(seen)] += seen
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "n": total[at]})

    found = tokens.where("seen is not null").select("seen").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect()
    counts = np.zeros(max((row[0] for row in found), default=2) + 1, "int64")
    counts[[row[0] for row in found]] = [row[1] for row in found]
    return counts[2:], int(counts[0]), int(counts[1]) / max(int(counts[0]), 1)


class Shard:
    """The unused documents of an inverted BM25 index, handed out one by one."""

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray, mean: float):
        found = [np.unique(i, return_counts=True) for i in ids]
        terms = np.concatenate([t for t, _ in found])
        owner = np.repeat(np.arange(len(ids)), [len(t) for t, _ in found])
        times = np.concatenate([c for _, c in found]).astype("float32")
        length = np.array([len(i) for i in ids], "float32")
        weight = rarity[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[owner] / mean))
        # Terms of many documents have a row in a matrix, the others a list each.
        spread = np.bincount(terms, minlength=len(rarity)) * 8 > len(ids)
        self.row, dense = np.cumsum(spread) - 1, spread[terms]
        self.matrix = np.zeros((int(spread.sum()), len(ids)), "float32")
        self.matrix[self.row[terms[dense]], owner[dense]] = weight[dense]
        terms, owner, weight = terms[~dense], owner[~dense], weight[~dense]
        order = np.argsort(terms, kind="stable")
        self.owner, self.weight, self.spread = owner[order], weight[order].astype("float64"), spread
        self.starts = np.searchsorted(terms[order], np.arange(len(rarity) + 1))
        self.free, self.first, self.seed, self.ranking = np.ones(len(ids), bool), 0, None, iter(())

    def _ranked(self, seed: np.ndarray):
        """Unused documents by their score for ``seed``; those without a common token last, ties in the given order."""
        terms = np.unique(seed)
        starts, ends = self.starts[terms], self.starts[terms + 1]
        lists = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True) if a < b] or [slice(0)]
        scores = -self.matrix[self.row[terms[self.spread[terms]]]].sum(axis=0) - np.bincount(
            np.concatenate([self.owner[x] for x in lists]), np.concatenate([self.weight[x] for x in lists]), len(self.free)
        )
        left = np.flatnonzero(self.free)
        scores = scores[left]
        # Most windows need only the best few.
        best = scores <= np.partition(scores, FEW)[FEW] if len(left) > FEW else np.ones(len(left), bool)
        for part in (best, ~best):
            yield from left[part][np.argsort(scores[part], kind="stable")].tolist()

    def take(self, seed: np.ndarray | None) -> int | None:
        """The best neighbour of ``seed``, the token ids of a text; without one, the first document. None if all are used."""
        if seed is None:
            while self.first < len(self.free) and not self.free[self.first]:
                self.first += 1
            doc = self.first if self.first < len(self.free) else None
        else:
            if seed is not self.seed:
                self.seed, self.ranking = seed, self._ranked(seed)
            doc = next(self.ranking, None)
        if doc is not None:
            self.free[doc] = False
        return doc


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end: int = 2) -> DataFrame:
    """Pieces of all documents in windows of at most ``window`` tokens (a power of two).

    Needs ``doc_id, text``; null texts hold only the ``end`` token that follows
    every document. Each token lies in exactly one piece: ``doc_id, start``
    (tokens of its document before it), ``length, ids_crc32`` (of its ids as
    32-bit integers), ``doc_tokens, sequence_id, offset`` (place in the
    window) and ``ids`` (binary). Windows are full, or their length is a
    smaller power of two. Repeated rows are documents of their own.
    """
    tokens = stored(token_table(docs, tokenizer, end), "tokens")
    documents, n, mean = token_statistics(tokens)
    rarity = np.log1p((n - documents + 0.5) / (documents + 0.5)).astype("float32")
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def fill(batches):
        worker_encoder.cache_clear()  # all texts are encoded, and the index needs the memory
        rows, sequence = [], TaskContext.get().partitionId() << 40
        room, seed = window, None
        last: list[tuple] = []  # pieces of the window that isn't full yet, which begins with a piece of the seed

        def shard(names, ids):
            nonlocal room, sequence, last, seed
            index = Shard(ids, shared.value, mean)
            while (doc := index.take(seed)) is not None:
                start, size = 0, len(ids[doc])
                seed = ids[doc] if seed is None else seed
                while start < size:
                    length = min(room, size - start)
                    last.append((names[doc], start, length, ids[doc][start : start + length], size))
                    start, room = start + length, room - length
                    if not room:
                        yield from place(last, sequence)
                        # The rest of a cut document is the seed of the next window.
                        last, room, sequence, seed = [], window, sequence + 1, ids[doc] if start < size else None

        def place(pieces, number):
            at = 0
            for name, start, length, ids, size in pieces:
                yield name, start, length, crc32(ids), size, number, at, ids.tobytes()
                at += length

        def powers():
            """Deal the last window's pieces out to windows of falling powers of two."""
            nonlocal sequence
            left, pieces = window - room, last[::-1]
            while left:
                size = 1 << left.bit_length() - 1
                part, free = [], size
                while free:
                    name, start, length, ids, total = pieces.pop()
                    take = min(free, length)
                    part.append((name, start, take, ids[:take], total))
                    if take < length:
                        pieces.append((name, start + take, length - take, ids[take:], total))
                    free -= take
                yield from place(part, sequence)
                left, sequence = left - size, sequence + 1

        def pieces():
            names, ids, held = [], [], 0
            for batch in in_slices(batches):
                for name, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids")), strict=True):
                    names.append(name)
                    ids.append(np.frombuffer(data, "<u4"))
                    held += len(ids[-1])
                    if held >= SHARD:
                        yield from shard(names, ids)
                        names, ids, held = [], [], 0
            if ids:
                yield from shard(names, ids)
            yield from powers()

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], columns)

        for row in pieces():
            rows.append(row)
            if len(rows) == 512:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    kinds = [pa.int64()] * 7 + [pa.binary()]
    near = tokens.where("ids is not null").repartitionByRange("near", "nearer", "doc_id").sortWithinPartitions("near", "nearer", "doc_id")
    return near.select("doc_id", "ids").mapInArrow(fill, ", ".join(f"{c} long" for c in columns[:-1]) + ", ids binary")
