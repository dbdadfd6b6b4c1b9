"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors meet in buckets first: each of several tables cuts a few random
projections into cells, and the vectors of one cell form a bucket. The numbers
of projections and tables follow from the number of vectors, so that buckets stay
small, and from the wanted recall. In a bucket, many more projections are sorted.
Around each vector a window on every projection holds the vectors it collides
with; pairs that collide often enough are verified by their exact cosine. The
least count is the one that a pair at the cosine limit reaches almost always.
Many near copies make a bucket large. It is divided into parts, and each pair of
parts is compared on its own, so that a task never holds more than two of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simkit.llm.common import stored
from simkit.operators.neighbors import connected_components

PROJECTIONS = 32
CELL = 2.0
#: Members of a bucket that are compared at once.
BLOCK = 512
#: Vectors of different directions that a bucket holds on average, at most.
AVERAGE = 64
#: Members of a bucket, or of a part of it, that a task holds at once; twice as many for a pair of parts.
HELD = 4096


def _same_cell(distance: float) -> float:
    """Chance that a random projection puts two vectors of this distance into one cell."""
    x = CELL / distance
    return math.erf(x / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def plan_tables(vectors: int, cosine: float, recall: float = 0.99) -> tuple[int, int]:
    """Projections per table and number of tables for so many vectors."""
    near, far = _same_cell(math.sqrt(2 - 2 * cosine) or 1e-9), _same_cell(math.sqrt(2))
    width = max(1, math.ceil(math.log(max(vectors / AVERAGE, 1)) / -math.log(far)))
    return width, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near**width)))


def collision_limits(cosine: float, recall: float = 0.999) -> tuple[float, int]:
    """Half width of the windows, and the collisions that a pair at the limit reaches with this chance."""
    window = 2 * math.sqrt(2 - 2 * cosine)
    p, reached = math.erf(2 / math.sqrt(2)), 1.0
    for least in range(PROJECTIONS):
        reached -= math.comb(PROJECTIONS, least) * p**least * (1 - p) ** (PROJECTIONS - least)
        if reached < recall:
            return window, least
    return window, PROJECTIONS


def _colliding(left: np.ndarray, right: np.ndarray, window: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``left``, row of ``right``) that collide on at least ``least`` projections."""
    counts = np.zeros(len(left) * len(right), "int64")
    for column in range(left.shape[1]):
        order = np.argsort(right[:, column])
        ordered = right[order, column]
        low = np.searchsorted(ordered, left[:, column] - window)
        size = np.searchsorted(ordered, left[:, column] + window, "right") - low
        places = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        counts[np.repeat(np.arange(len(left)) * len(right), size) + order[places]] += 1
    return np.divmod(np.flatnonzero(counts >= least), len(right))


def part_pairs(buckets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal each row of a large bucket out to all pairs of parts that its own part belongs to.

    ``buckets`` has ``id, table, bucket``; ``sizes`` has ``table, bucket, size`` of
    those with more than ``HELD`` members. Adds ``part`` and the pair, ``low``
    and ``high``. Members of different parts meet in one pair; those of one part
    are to be compared where ``low = high``.
    """
    parts = F.coalesce(F.ceil(F.col("size") / HELD), F.lit(1)).cast("int")
    dealt = buckets.join(sizes, ["table", "bucket"], "left").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("size", "other")
    )


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99) -> DataFrame:
    """Links and group of every vector: ``vec_id, n_links, component_id, kept``.

    Needs ``vec_id, embedding``. ``n_links`` counts the other vectors found at
    ``cosine`` or more, none below it; ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the row that has it. Equal vectors
    are compared once and never missed; others at the limit are found with the
    chance ``recall``, closer ones more surely. Vectors that are null, zero, or
    hold nulls or non-finite numbers, and rows without an id, link with nothing.
    Vectors of different lengths are never compared.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", "embedding")
    distinct = stored(
        rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    width, tables = plan_tables(distinct.count(), cosine, recall)
    window, least = collision_limits(cosine)

    def unit(batch) -> list[np.ndarray]:
        out = [np.array(v, "float64") for v in batch.column("embedding").to_pylist()]
        return [v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for v in out]

    def cells_of(batch):
        """Rows of each length of vectors, and their cells in all tables."""
        units = unit(batch)
        for size in sorted({len(v) for v in units}):
            at = [i for i, v in enumerate(units) if len(v) == size]
            rng = np.random.default_rng(size)
            directions, shift = rng.standard_normal((size, tables * width)), rng.random(tables * width) * CELL
            cells = np.floor((np.stack([units[i] for i in at]) @ directions + shift) / CELL).astype("int64")
            mixer = rng.integers(1, 1 << 62, (tables, width)) * 2 + 1
            yield at, (cells.reshape(len(at), tables, width) * mixer).sum(axis=2) + np.arange(tables) * 7919 + size

    def count(batches):
        for batch in batches:
            for at, keys in cells_of(batch):
                for table in range(tables):
                    bucket, size = np.unique(keys[:, table], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"table": pa.array(np.full(len(bucket), table), pa.int32()), "bucket": bucket, "size": size})

    def spread(batches):
        for batch in batches:
            for at, keys in cells_of(batch):
                part = batch.take(pa.array(at))
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c) for c in ("id", "copies", "embedding")), pa.array(np.full(len(at), table), pa.int32()),
                         pa.array(keys[:, table]), pa.array(keys.tolist(), pa.list_(pa.int64()))],
                        ["id", "copies", "embedding", "table", "bucket", "keys"],
                    )

    def compare(members: list[tuple]) -> tuple[list, list, list]:
        """Links of a bucket, or between two parts: ids, what they are connected to, and weights of direct links."""
        ids, copies, table, keys, part, units = (np.array(c) for c in zip(*members, strict=True))
        projected = units @ np.random.default_rng(1).standard_normal((units.shape[1], PROJECTIONS))
        order = np.lexsort((projected[:, 0], part))
        ids, copies, keys, units, projected = (c[order] for c in (ids, copies, keys, units, projected))
        found, root, before = np.zeros(len(ids), "int64"), np.arange(len(ids)), int(table[0])
        first = int((part == part.min()).sum())  # all members, unless these are two parts
        starts = range(0, first, BLOCK)
        for a in starts:
            for b in range(first, len(ids), BLOCK) if first < len(ids) else (b for b in starts if b >= a):
                one, other = _colliding(projected[a : min(a + BLOCK, first)], projected[b : b + BLOCK], window, least)
                one, other = one + a, other + b
                real = one < other
                one, other = one[real], other[real]
                near = np.einsum("ij,ij->i", units[one], units[other]) >= cosine
                one, other = one[near], other[near]
                # A pair that met in an earlier table was counted there.
                new = ~(keys[one, :before] == keys[other, :before]).any(axis=1)
                one, other = one[new], other[new]
                np.add.at(found, one, copies[other])
                np.add.at(found, other, copies[one])
                while len(one) and (root[one] != root[other]).any():
                    low = np.minimum(root[one], root[other])
                    for side in (one, other):
                        np.minimum.at(root, root[side], low)
                        np.minimum.at(root, side, low)
                    root = root[root]
        linked = np.flatnonzero(found)
        return ids[linked].tolist(), ids[root[linked]].tolist(), found[linked].tolist()

    def link(batches):
        def links():
            # One part of a pair may be empty; the other is compared with itself elsewhere.
            if len(held) > 1 and (pair[2] == pair[3] or held[0][4] != held[-1][4]):
                yield pa.RecordBatch.from_pydict(dict(zip(("src", "dst", "n"), compare(held), strict=True)), schema)

        held, pair = [], None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("id", "copies", "table", "keys", "part")]
            pairs = zip(*(batch.column(c).to_pylist() for c in ("table", "bucket", "low", "high")), strict=True)
            for key, *member in zip(pairs, *columns, unit(batch), strict=True):
                if key != pair:
                    yield from links()
                    held, pair = [], key
                held.append(tuple(member))
        yield from links()

    schema = pa.schema([(c, pa.int64()) for c in ("src", "dst", "n")])
    buckets = distinct.mapInArrow(
        spread, "id long, copies long, embedding array<double>, table int, bucket long, keys array<long>"
        if dict(vectors.dtypes)["embedding"] == "array<double>"
        else "id long, copies long, embedding array<float>, table int, bucket long, keys array<long>",
    )
    sizes = distinct.mapInArrow(count, "table int, bucket long, size long").groupBy("table", "bucket").agg(F.sum("size").alias("size"))
    pair = ["table", "bucket", "low", "high"]
    dealt = part_pairs(buckets, stored(sizes.where(F.col("size") > HELD), "large-buckets")).repartition(*pair)
    found = stored(dealt.sortWithinPartitions(*pair, "part").mapInArrow(link, "src long, dst long, n long"), "vector-links")
    groups = connected_components(found.select("src", "dst")).withColumnRenamed("item_id", "id")
    named = (
        distinct.join(found.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("n")), "id", "left").join(groups, "id", "left")
        .select("embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                F.coalesce("cluster_id", "id").alias("component_id"))
    )
    single = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = rows.where(usable).join(named, "embedding").select("vec_id", "n_links", "component_id").unionByName(single)
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
