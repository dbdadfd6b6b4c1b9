"""Write documents as binary token files for training, and read them back.

Documents are ordered by id over all files. A data file holds nothing but token
ids, one after the other, so that a trainer can map it into memory. The index
beside it holds the document ids and the ends of the documents in Elias-Fano
code: offsets are found by select, in a few bits per document. A table of the
files names those that belong to the corpus: tasks that were lost or repeated
leave files that it doesn't list.
"""

from __future__ import annotations

import uuid
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simkit.llm.common import in_slices
from simkit.llm.elias_fano import EliasFano
from simkit.llm.tokens import Encoder

#: Bytes of ids that a task reads at once, besides those of a longer document.
BLOCK = 16 << 20


def _absolute(spark: SparkSession, folder: str) -> str:
    """The folder with its file system, so that tasks on other machines mean the same place."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return whole.replace("file:/", "file:///", 1) if whole.startswith("file:/") and "://" not in whole else whole


def write(docs: DataFrame, folder: str, tokenizer: str, end: int = 2) -> None:
    """Encode ``doc_id, text`` of all rows into files in a new ``folder``.

    ``tokenizer`` is the content of a tokenizer file. Each text's ids are
    followed by ``end``; a null text has only that. Rows without an id come
    first; rows of one id are ordered by text. Ids take two bytes each if the
    vocabulary allows it, else four.
    """
    spark = docs.sparkSession
    root, shared = _absolute(spark, folder), spark.sparkContext.broadcast(tokenizer)

    def save(batches):
        encoder = Encoder(shared.value)
        width = "<u2" if max(encoder.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else "<u4"
        where, path = fs.FileSystem.from_uri(root)
        where.create_dir(path, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        ids, ends, without = [], [], 0
        with where.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in in_slices(batches):
                encoded = encoder.encode(batch.column("text").to_pylist(), end)
                for doc_id, data in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                    tokens = np.frombuffer(data, "<u4").astype(width)
                    out.write(tokens.tobytes())
                    ends.append(len(tokens) + (ends[-1] if ends else 0))
                    if doc_id is None:
                        without += 1
                    else:
                        ids.append(doc_id)
        if ends:
            with where.open_output_stream(f"{path}/{name}.index") as out:
                out.write(EliasFano.of(ids).to_bytes() + EliasFano.of(ends).to_bytes())
            row = {"part": TaskContext.get().partitionId(), "file": name, "width": width, "without_id": without}
            yield pa.RecordBatch.from_pylist(
                [row | {"n_tokens": ends[-1]}],
                pa.schema({"part": pa.int32(), "file": pa.string(), "width": pa.string(), "without_id": pa.int64(), "n_tokens": pa.int64()}),
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(save, "part int, file string, width string, without_id long, n_tokens long").write.parquet(
        f"{folder}/files"
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the files: ``doc_id, start, n_tokens, ids_crc32``, in id order within each file.

    ``start`` counts the ids of all documents before it in the corpus, and
    ``ids_crc32`` covers the document's ids as 32-bit integers.
    """
    root = _absolute(spark, folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def load(batches):
        where, path = fs.FileSystem.from_uri(root)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with where.open_input_stream(f"{path}/{row['file']}.index") as index:
                data = index.read()
            ids, at = EliasFano.read(data)
            ends = EliasFano.read(data, at)[0].decode()
            ids = [None] * row["without_id"] + ids.decode().tolist()
            size = np.dtype(row["width"]).itemsize
            with where.open_input_stream(f"{path}/{row['file']}.ids") as file:
                first, done = 0, 0
                while first < len(ends):
                    last = max(first + 1, int(np.searchsorted(ends, done + BLOCK // size, "right")))
                    tokens = np.frombuffer(file.read((int(ends[last - 1]) - done) * size), row["width"]).astype("<u4")
                    cuts = np.r_[done, ends[first:last]] - done
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[first:last], pa.int64()), pa.array(row["start"] + done + cuts[:-1]), pa.array(np.diff(cuts)),
                            pa.array([crc32(tokens[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    first, done = last, int(ends[last - 1])

    spread = files.repartition(spark.sparkContext.defaultParallelism * 4, "part")
    return spread.mapInArrow(load, "doc_id long, start long, n_tokens long, ids_crc32 long")
