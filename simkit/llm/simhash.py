"""Near-duplicate documents by SimHash, linked with the help of pivot distance tables.

A fingerprint has 64 bits, each decided by a majority of the hashes of a text's
word shingles. Two fingerprints that differ in at most three bits agree in one
of four 16-bit parts, so they meet in a bucket of that part. There, a table holds
every fingerprint's distances to a set of pivots. By the triangle inequality two
fingerprints can't be closer than the largest difference of their table rows:
most pairs are discarded by that, and the rest are compared. Large buckets are
divided again by parts of the other bits, which loses no pair either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simkit.llm.common import stored, with_computed, words_of
from simkit.operators.neighbors import connected_components

#: Largest bucket that is compared as it is.
BUCKET = 1024
PIVOTS = 24


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of a whole text; 0 without words. Shorter texts are one shingle."""
    words = words_of(text, lower=True)
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(row), 42) for row in rows), "<u8")
    ones = np.zeros(64, "int64")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view("uint8").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _compare(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions whose fingerprints differ in at most ``distance`` bits."""
    pivots = np.random.default_rng(0).integers(0, 1 << 64, PIVOTS, "uint64", endpoint=False)
    table = np.bitwise_count(prints[:, None] ^ pivots).astype("int16")
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    # In the order of the first column, partners lie in a window behind each row.
    count = np.searchsorted(table[:, 0], table[:, 0] + distance, "right") - np.arange(len(prints)) - 1
    left = np.repeat(np.arange(len(prints)), count)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
    for column in range(1, PIVOTS):
        if len(left) < len(prints):
            break
        near = np.abs(table[left, column] - table[right, column]) <= distance
        left, right = left[near], right[near]
    near = np.bitwise_count(prints[left] ^ prints[right]) <= distance
    return order[left[near]], order[right[near]]


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest position that the pairs connect it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_prints(prints: np.ndarray, distance: int = 3, open_bits: np.ndarray | None = None):
    """Yield (positions, position each is connected to) for distinct fingerprints.

    Connected positions form the same groups as all near pairs do, with at most
    one row per position and bucket. ``open_bits`` are those in which the
    fingerprints may differ.
    """
    open_bits = np.arange(64) if open_bits is None else open_bits
    if len(prints) <= BUCKET or len(open_bits) <= 10:
        label = _forest(len(prints), *_compare(prints, distance))
        moved = np.flatnonzero(label != np.arange(len(prints)))
        yield moved, label[moved]
        return
    for part in np.array_split(open_bits, distance + 1):
        values = prints & np.bitwise_or.reduce(np.uint64(1) << part.astype("uint64"))
        order = np.argsort(values, kind="stable")
        cuts = np.flatnonzero(np.diff(values[order])) + 1
        for members in np.split(order, cuts):
            if len(members) > 1:
                for one, other in near_prints(prints[members], distance, np.setdiff1d(open_bits, part)):
                    yield members[one], members[other]


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Connect near fingerprints. ``prints``: distinct ``print`` with an ``id``; gives ``src, dst`` ids."""
    size = 64 // (distance + 1)
    parts = [F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("print", i * size).bitwiseAND((1 << size) - 1).alias("value"))
             for i in range(distance + 1)]
    buckets = (
        prints.select("id", "print", F.explode(F.array(*parts)).alias("b"))
        .select("id", "print", (F.col("b.value") * (distance + 1) + F.col("b.part")).alias("bucket"))
        .repartition("bucket").sortWithinPartitions("bucket")
    )

    def connect(batches):
        held = [np.zeros(0, "int64")] * 3

        def edges(columns):
            ids, marks, bucket = columns
            found = []
            for a, b in zip(*(lambda c: (c[:-1], c[1:]))(np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]), strict=True):
                if b - a > 1:
                    found += [(ids[a:b][x], ids[a:b][y]) for x, y in near_prints(marks[a:b].view("uint64"), distance) if len(x)]
            if found:
                yield pa.RecordBatch.from_pydict({"src": np.concatenate([x for x, _ in found]), "dst": np.concatenate([y for _, y in found])})

        for batch in batches:
            held = [np.r_[h, batch.column(c).to_numpy()] for h, c in zip(held, ("id", "print", "bucket"), strict=True)]
            if len(held[2]) and held[2][0] != held[2][-1]:
                whole = int(np.searchsorted(held[2], held[2][-1]))  # the last bucket may go on
                yield from edges([h[:whole] for h in held])
                held = [h[whole:] for h in held]
        if len(held[2]):
            yield from edges(held)

    return buckets.select("id", "print", "bucket").mapInArrow(connect, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits. Documents are linked if their
    fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest ``doc_id`` reachable by links. Null and empty texts have
    fingerprint 0. Rows without an id get their group but link nothing; repeated
    rows are repeated in the result.
    """
    marked = stored(
        with_computed(
            docs.select("doc_id", "text"), "print long",
            lambda b: [np.array([fingerprint(t, shingle) for t in b.column("text").to_pylist()], "uint64").view("int64")],
            keep=["doc_id"],
        ),
        "fingerprints",
    )
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("id"))
    groups = connected_components(links(prints.where("id is not null"), distance))
    named = prints.join(groups.withColumnRenamed("item_id", "id"), "id", "left").select(
        "print", F.coalesce("cluster_id", "id").alias("component_id")
    )
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
