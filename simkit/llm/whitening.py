"""Whiten embeddings: decorrelate them and give the strongest directions equal variance.

The directions are the leading eigenvectors of the covariance. They are found by
subspace iteration: a block of vectors is multiplied by the covariance again and
again, combined by a Chebyshev recurrence that shrinks everything outside the
wanted part of the spectrum. A product is one pass over the centred data, summed
by Spark; the covariance itself is never built. Between filters, the block is
made orthogonal and rotated to its best approximations, until the error that is
left in every direction is certified to be tiny.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simkit.llm.common import in_slices, stored, with_computed

#: Passes of one filter, and of the first look at where the spectrum ends.
DEGREE, LOOK = 10, 8
#: Extra directions in the block for each wanted one. They speed up the filter.
SPARE = 2
#: What ``V q - e q`` may be for a unit direction q, as a share of the greatest eigenvalue.
RESIDUAL = 1e-13
ROUNDS = 100


@dataclass(frozen=True)
class Whitening:
    """Unit directions as columns by falling variance, and what is known of the fitted vectors."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean. Whole numbers are taken off first, which keeps the digits of small differences."""
        whole = np.rint(self.sums / self.count)
        return (vectors - whole) - (self.sums - self.count * whole) / self.count

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector has only finite entries, and the given number of them."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    fits = F.size(vector) > 0 if size is None else F.size(vector) == size
    return F.coalesce(vector.isNotNull() & fits & finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().cast(pa.float64(), safe=False)
    return np.asarray(values).reshape(len(column), -1)


def _summed(blocks: DataFrame, of_block) -> np.ndarray:
    """Sum a small array that ``of_block`` computes of every block of vectors."""

    def run(batches):
        total = None
        for batch in in_slices(batches):
            for data, size in zip(batch.column("block").to_pylist(), batch.column("size").to_pylist(), strict=True):
                one = np.asarray(of_block(np.frombuffer(data).reshape(-1, size)), "float64").ravel()
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    rows = blocks.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(rows))
    out[[row["at"] for row in rows]] = [row["value"] for row in rows]
    return out


def _lower_end(product, size: int, rng: np.random.Generator) -> float:
    """A number below nearly all of the spectrum, from a few Lanczos steps."""
    basis, diagonal, beside = [np.linalg.qr(rng.standard_normal((size, 1)))[0]], [], []
    for _ in range(min(LOOK, size)):
        w = product(basis[-1])
        diagonal.append(float((basis[-1] * w).sum()))
        for _ in range(2):
            for q in basis:
                w = w - q * (q * w).sum()
        beside.append(float(np.linalg.norm(w)))
        if beside[-1] <= 1e-12 * max(1e-300, abs(diagonal[0])):
            break
        basis.append(w / beside[-1])
    k = len(diagonal)
    ends = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[: k - 1], 1) + np.diag(beside[: k - 1], -1))
    return max(0.0, float(ends[0]) - beside[-1])


def _filtered(product, block: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """Shrink what the covariance has between ``low`` and ``high``, against all above, by a Chebyshev polynomial."""
    half, middle = (high - low) / 2, (high + low) / 2
    scale = first = half / (top - middle)
    before, now = block, (product(block) - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def fit(vectors: DataFrame, components: int = 16, column: str = "vector") -> Whitening | None:
    """Learn the whitening from every distinct vector once.

    Vectors that are null or hold null or non-finite entries are left out, and so
    are those of another length than most. There are fewer components if the
    vectors vary in fewer directions, and the result is None without vectors.
    Sums of whole numbers are exact below 2**53.
    """
    vector = F.col(column)
    sizes = vectors.where(usable(vector)).groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    if not sizes:
        return None
    size = sizes[0]["size"]

    def pack(batches):
        for batch in in_slices(batches):
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist([{"size": size, "block": _matrix(batch.column(0)).tobytes()}])

    distinct = vectors.where(usable(vector, size)).select(vector).distinct()
    blocks = stored(distinct.mapInArrow(pack, "size long, block binary"), "vectors")
    count, *sums = _summed(blocks, lambda x: np.r_[len(x), x.sum(axis=0)])
    start = Whitening(int(count), np.array(sums), np.empty((size, 0)), np.empty(0), 0.0)
    total = float(_summed(blocks, lambda x: (start.centred(x) ** 2).sum())[0]) / count

    def product(block: np.ndarray) -> np.ndarray:
        def of_block(x: np.ndarray) -> np.ndarray:
            x = start.centred(x)
            return x.T @ (x @ block)

        return _summed(blocks, of_block).reshape(block.shape) / count

    rng = np.random.default_rng(7)
    wanted = min(components, size)
    block = np.linalg.qr(rng.standard_normal((size, min(size, wanted * (1 + SPARE)))))[0]
    low = _lower_end(product, size, rng) if block.shape[1] < size else 0.0
    for _ in range(ROUNDS):
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        left = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max()
        if left <= RESIDUAL * max(values[0], 1e-300) or values[0] <= 1e-14 * total:
            break
        high = float(values[-1])
        block = _filtered(product, block, min(low, 0.9 * high), high, float(values[0])) if 0 < high < values[0] else image
        block = np.linalg.qr(block)[0]
    else:
        raise RuntimeError(f"the directions are still off by {left / values[0]:.1e} after {ROUNDS} rounds")
    some = int((values[:wanted] > 1e-12 * max(total, 1e-300)).sum())
    done = Whitening(int(count), start.sums, block[:, :some], values[:some], total)
    if not some:
        return done

    def spread(x: np.ndarray) -> np.ndarray:
        y = done.apply(x)
        return np.vstack([y.T @ y, y.sum(axis=0)])

    second = _summed(blocks, spread).reshape(some + 1, some) / count
    error = np.abs(second[:-1] - np.outer(second[-1], second[-1]) - np.eye(some)).max()
    return Whitening(done.count, done.sums, done.directions, done.variances, total, float(error))


def transform(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Add ``whitened``, one number for each component, to all rows with a usable vector; the others go."""
    usable_rows = vectors.where(usable(F.col(column), len(model.sums)))
    return with_computed(usable_rows, "whitened array<double>", lambda batch: [list(model.apply(_matrix(batch.column(column))))])


def report(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten ``vec_id, vector`` (whole numbers); one row for each usable vector and component.

    Columns: ``vec_id, component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean times n squared, exact; null
    beyond 63 bits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the whitened
    distinct vectors is from the identity). Without usable vectors, or if all are
    equal, there are no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(vectors, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = F.lit(model.count), F.array(*[F.lit(int(s)) for s in model.sums])
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    off = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = transform(vectors.select("vec_id", "vector"), model)
    rows = rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), n.cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
