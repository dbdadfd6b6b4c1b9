"""Find passages of benchmark items in documents by winnowing.

Of every ten consecutive words, the least hash of five of them is the
fingerprint. Equal passages have equal fingerprints wherever they stand, so a
document and an item that share ten words always share one. Fingerprints of
documents are joined with those of the items, and each hit is extended to all
ten words around it. A bit table of fixed size tells beforehand which
fingerprints can't occur in any item, so that clean text is never shuffled.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from simkit.llm.common import LOWER_BYTES, in_slices, stored, with_computed

#: Words of a window, and of the grams whose least hash stands for it.
WINDOW, GRAM = 10, 5
#: Bits of the table that tells which fingerprints no item has: 4 MB, however many items there are.
BITS = 1 << 25
#: Distinct words whose hashes a task remembers before it starts anew.
REMEMBERED = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = (string.ascii_letters + string.digits).encode()
#: A-Z in lower case, and a space for every ASCII character that is neither a letter nor a digit.
_PLAIN = bytes(LOWER_BYTES[b] if b >= 0x80 or b in _LETTERS else 0x20 for b in range(256))


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """A hash for each word of a text."""
        words = (text or "").encode("utf-8", "replace").translate(_PLAIN).split()
        return np.fromiter(map(self.__getitem__, words), "uint64", len(words))


def _joined(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Hashes of all stretches of ``size`` words."""
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out *= np.uint64(factor)
        out += words[k : len(words) - size + 1 + k]
    out ^= out >> np.uint64(31)
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def fingerprints(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each window of hashed words its fingerprint, and a hash of the whole window."""
    if len(words) < window:
        return np.empty(0, "uint64"), np.empty(0, "uint64")
    grams, size = _joined(words, min(GRAM, window), 0x100000001B3), len(words) - window + 1
    least = grams[:size].copy()
    for k in range(1, len(grams) - size + 1):
        np.minimum(least, grams[k : k + size], out=least)
    return least, _joined(words, window, 0x5851F42D4C957F2D)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Every distinct window of every item: ``item_id, size, print, whole``. Shorter items are one window."""
    schema = T.StructType([benchmark.schema["item_id"], *T.StructType.fromDDL("size int, print long, whole long")])

    def windows(batches):
        hashes = _Hashes()
        for batch in in_slices(batches):
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = hashes.of(text)
                if size := min(WINDOW, len(words)):
                    least, whole = (x.view("int64") for x in fingerprints(words, size))
                    item = batch.column("item_id").slice(i, 1).take(pa.array(np.zeros(len(least), "int64")))
                    yield pa.RecordBatch.from_arrays([item, pa.array(np.full(len(least), size, "int32")), pa.array(least), pa.array(whole)], schema.names)

    return benchmark.select("item_id", "text").mapInArrow(windows, schema).distinct()


def _bit_table(windows: DataFrame) -> bytes:
    """One bit for each possible value of a fingerprint's last bits: set if an item has such a fingerprint."""
    bit = F.col("print").bitwiseAND(BITS - 1)
    part = windows.select(F.shiftright(bit, 15).alias("part"), (bit % 32768).alias("bit"))
    table = bytearray(BITS // 8)
    for row in part.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        table[row["part"] * 4096 : row["part"] * 4096 + 4096] = row["bits"]
    return bytes(table)


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add what every whole text shares with benchmark items (``item_id, text``).

    New columns: ``n_words``; ``spans``, the first and last words (from 0) of all
    stretches covered by shared windows, in order; and ``items``, the ids of the
    items with a shared window as text, sorted. Both are empty for clean texts.
    Words are letters, digits and other characters than ASCII ones, A-Z in lower
    case. Null and empty texts have no words. Every row of ``docs`` has its own
    result, repeated or without an id; an item without an id marks words, but is
    not listed. Columns of ``docs`` with the new names are replaced.
    """
    spark = docs.sparkSession
    windows = stored(_item_windows(benchmark), "benchmark-windows")
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    table, hashes, counted = spark.sparkContext.broadcast(_bit_table(windows)), _Hashes(), [0]

    def compute(batch):
        bits, numbers, counts, found = np.frombuffer(table.value, "uint8"), [], [], []
        for text in batch.column("text").to_pylist():
            words, hits = hashes.of(text), []
            for size in sizes:
                least, whole = fingerprints(words, size)
                low = least & np.uint64(BITS - 1)
                at = np.flatnonzero((bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype("uint8")) & 1)
                hits += [
                    {"start": s, "size": size, "print": p, "whole": w}
                    for s, p, w in zip(at.tolist(), least[at].view("int64").tolist(), whole[at].view("int64").tolist(), strict=True)
                ]
            numbers.append((TaskContext.get().partitionId() << 40) + counted[0])
            counted[0] += 1
            counts.append(len(words))
            found.append(hits)
        return numbers, counts, found

    fields = "_row long, n_words long, _found array<struct<start:long,size:int,print:long,whole:long>>"
    read = stored(with_computed(docs.drop("spans", "items"), fields, compute, keep), "benchmark-hits")
    same = ["size", "print", "whole"]
    hits = read.where(F.size("_found") > 0).select("_row", F.inline("_found"))
    shared = stored(hits.join(windows.select(*same).distinct(), same, "left_semi"), "benchmark-shared")

    end = F.col("start") + F.col("size")
    before = Window.partitionBy("_row").orderBy("start", "size")
    reached = F.max(end).over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = shared.select("_row", "start", end.alias("end"), F.coalesce(F.col("start") > reached, F.lit(True)).cast("int").alias("new"), "size")
    stretch = begins.withColumn("stretch", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    spans = stretch.groupBy("_row", "stretch").agg(F.min("start").alias("first"), (F.max("end") - 1).alias("last"))
    spans = spans.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    # A window's items are looked up once for each text that has it, however often it stands there.
    items = shared.select("_row", *same).distinct().join(windows, same).select("_row", F.col("item_id").cast("string").alias("item")).distinct()
    items = items.groupBy("_row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    none = F.array().cast("array<struct<first:long,last:long>>"), F.array().cast("array<string>")
    return read.join(spans, "_row", "left").join(items, "_row", "left").select(
        *[c for c in read.columns if c not in ("_row", "_found")],
        F.coalesce("spans", none[0]).alias("spans"), F.coalesce("items", none[1]).alias("items"),
    )
