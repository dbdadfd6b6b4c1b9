"""Small helpers that the document operators share."""

from __future__ import annotations

import string
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from simkit.session import scratch_path

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Maps the bytes A-Z to a-z and leaves every other byte alone.
LOWER_BYTES = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

#: The scratch folders that this process wrote, by the frame that reads each.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later jobs then neither repeat the work nor depend on an executor that
    may be lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    frame = df.sparkSession.read.parquet(path)
    _folders[frame] = path
    return frame


def discard(frame: DataFrame) -> None:
    """Delete the scratch folder of a frame from ``stored`` that no later job reads."""
    spark = frame.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(frame))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the much faster ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The UTF-8 words of a text, split at ASCII white space; none for null."""
    raw = (text or "").encode("utf-8", "replace")
    return (raw.translate(LOWER_BYTES) if lower else raw).split()


def in_slices(batches, size: int = 4 << 20):
    """Cut Arrow batches into slices of about ``size`` bytes, and of one row at least.

    Python objects take several times the memory of the Arrow data they are made from.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_computed(docs: DataFrame, fields: str, compute, keep: list[str] | None = None) -> DataFrame:
    """Add columns that Python computes from whole Arrow batches of rows.

    ``fields`` is the schema text of the new columns, and ``compute`` turns a
    record batch into one list or array for each. Input columns of the same
    names are replaced; the others pass through as they are, or only those in
    ``keep``. Spark bounds a batch by rows and bytes, so memory stays bounded.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    old = [f for f in docs.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    types = to_arrow_schema(new)

    def run(batches):
        for batch in in_slices(batches):
            computed = [pa.array(v, t.type) for v, t in zip(compute(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in old] + computed, [f.name for f in old] + new.names
            )

    return docs.mapInArrow(run, T.StructType([*old, *new]))
