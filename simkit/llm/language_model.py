"""Score texts with a hierarchical Pitman-Yor language model.

Every context is a restaurant: its customers are the words that followed it, and
each table serves one word. A new table sends one customer to the parent
restaurant that all contexts share, and a new table there draws on a uniform
distribution. Contexts are the previous word's bucket: a frequent word mostly has
one for itself, and rare words share theirs. Gibbs sweeps seat the customers of
each word anew, given all other tables, and the predictive probabilities of
several sweeps are averaged.

Work is dealt out twice. Chunks of documents list their distinct (word, context)
entries; entries of one word meet in one shard, which counts and seats them and
answers each chunk. After each sweep, the tables of all shards are summed for the
next one. The chunk then sums the probabilities of its documents. A
word, however frequent, is listed once per chunk and context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simkit.llm.common import discard, in_slices, stored, words_of

#: Tokens of one chunk of documents, besides those of a longer document.
CHUNK = 1_000_000
#: Stands in for the end of a text, which is also the context of its first word.
END = b"\n"


@dataclass(frozen=True)
class Restaurants:
    """Settings: number of contexts (65,536 at most), discounts and strengths of both levels, and Gibbs sweeps."""

    contexts: int = 65536
    discount: float = 0.8
    strength: float = 5.0
    parent_discount: float = 0.6
    parent_strength: float = 100.0
    unused_sweeps: int = 2
    sweeps: int = 3


def _sum_by(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(at, values, size).astype("int64")


def seat(customers: np.ndarray, chance: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables of each dish, its customers arriving one by one.

    ``chance`` is the weight of a new table: (strength + discount * all tables)
    times the parent's probability. After the 32nd customer the chance is held
    for a stretch of customers, each stretch an eighth longer.
    """
    tables = np.minimum(customers, 1)
    at, step = 1, 1
    left = np.flatnonzero(customers > 1)
    while len(left):
        new = chance[left] / (chance[left] + np.maximum(at - discount * tables[left], 1e-9))
        tables[left] += rng.binomial(np.minimum(step, customers[left] - at), new)
        at += step
        step = max(1, at // 8) if at >= 32 else 1
        left = left[customers[left] > at]
    return tables


def score(docs: DataFrame, train, settings: Restaurants = Restaurants()) -> DataFrame:
    """Log10 probability of every whole text, learnt from the rows where ``train`` (a column) is true.

    Tokens are words with A-Z in lower case and one end per text; a null text
    has only the end. Returns ``doc_id, trained, n_tokens, n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (from counts of
    single tokens with 0.1 added) and ``score`` (of the model). Perplexity is
    ``10 ** (-score / n_tokens)``. Rows may repeat. Without training rows every
    token is unknown and has the one probability that is left.
    """
    spark, s = docs.sparkSession, settings
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # small ones, as each must fit into memory
    blob = pa.schema([("chunk", pa.int64()), ("shard", pa.int32()), ("data", pa.list_(pa.binary()))])

    def packed(numbers: np.ndarray) -> bytes:
        """The first bytes of all numbers, then the second ones: most upper bytes are zero and pack well."""
        flat = np.ravel(numbers)
        return zstandard.ZstdCompressor().compress(flat.view("uint8").reshape(-1, flat.itemsize).T.tobytes())

    def row(chunk: int, shard: int, *arrays) -> dict:
        return {"chunk": chunk, "shard": shard, "data": [packed(a) for a in arrays]}

    def array(data: bytes, kind: str) -> np.ndarray:
        unpacked = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "uint8")
        return np.ascontiguousarray(unpacked.reshape(np.dtype(kind).itemsize, -1).T).ravel().view(kind)

    def steps_of(context: np.ndarray) -> np.ndarray:
        """Contexts as steps from one to the next, modulo 2**16: those of a frequent word lie close and pack well."""
        return np.diff(context.astype("uint16"), prepend=np.uint16(0))

    def contexts_in(data: bytes) -> np.ndarray:
        return np.cumsum(array(data, "uint16"), dtype="uint16")

    def list_entries(batches):
        digest, end = xxhash.xxh64_intdigest, np.array([xxhash.xxh64_intdigest(END)], "uint64")
        ids, known, parts, held, name = [], [], [], 0, TaskContext.get().partitionId() << 32

        def chunk():
            lengths = np.array([len(p) for p in parts])
            words = np.concatenate(parts)
            context = np.concatenate([np.r_[end, p[:-1]] for p in parts]) % np.uint64(s.contexts)
            distinct, word = np.unique(words, return_inverse=True)
            order = np.lexsort((distinct, distinct % np.uint64(shards)))  # words of a shard side by side
            place = np.empty(len(order), "int64")
            place[order] = np.arange(len(order))
            distinct = distinct[order]
            entry, where = np.unique(place[word] * s.contexts + context.astype("int64"), return_inverse=True)
            counts = _sum_by(where, np.repeat(np.array(known), lengths), len(entry))
            owner, context = entry // s.contexts, entry % s.contexts
            in_training = np.bincount(context, counts, s.contexts).astype("int64")
            null = np.array([i is None for i in ids])
            # A text's probability doesn't depend on the order of its factors; sorted, they take half the space.
            where = where[np.lexsort((where, np.repeat(np.arange(len(parts)), lengths)))]
            steps = np.diff(where, prepend=0).astype("int32")
            yield row(name, -1, np.array([i or 0 for i in ids], "int64"), null, np.array(known), lengths, steps,
                      steps_of(context), np.bincount(owner).astype("uint32"), in_training)
            cuts = np.searchsorted(distinct % np.uint64(shards), np.arange(shards + 1))
            each = np.searchsorted(owner, np.arange(len(distinct) + 1))
            for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if a < b:
                    e = slice(each[a], each[b])
                    yield row(name, shard, np.diff(distinct[a:b], prepend=np.uint64(0)), np.diff(each[a : b + 1]).astype("uint32"),
                              steps_of(context[e]), counts[e].astype("uint32"))

        for batch in in_slices(batches):
            for doc_id, text, trains in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "trains")), strict=True):
                words = words_of(text, lower=True)
                ids.append(doc_id)
                known.append(trains)
                parts.append(np.r_[np.fromiter(map(digest, words), "uint64", len(words)), end])
                held += len(parts[-1])
                if held >= CHUNK:
                    for one in chunk():
                        yield pa.RecordBatch.from_pylist([one], blob)
                    ids, known, parts, held, name = [], [], [], 0, name + 1
        if ids:
            for one in chunk():
                yield pa.RecordBatch.from_pylist([one], blob)

    schema = "chunk long, shard int, data array<binary>"
    lists = stored(
        docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("trains")).mapInArrow(list_entries, schema), "entries"
    )

    def added_up(frame: DataFrame, column: int) -> np.ndarray:
        """Sum arrays of a fixed, small length over all rows."""

        def numbers(batches):
            total = 0
            for batch in in_slices(batches):
                total = total + sum(array(d[column], "int64") for d in batch.column("data").to_pylist())
            if np.ndim(total):
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "n": total})

        rows = frame.select("data").mapInArrow(numbers, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
        out = np.zeros(max((r["at"] for r in rows), default=-1) + 1, "int64")
        out[[r["at"] for r in rows]] = [r["n"] for r in rows]
        return out

    chunks = lists.where("shard = -1")
    customers = added_up(chunks, 7)
    customers = customers if len(customers) else np.zeros(s.contexts, "int64")
    kept = s.sweeps

    def merged(lists: list):
        """The lists of a shard, and its distinct entries with their training counts, sorted by word and context."""
        words = [np.cumsum(array(d[0], "uint64"), dtype="uint64") for d in lists]
        contexts = [contexts_in(d[2]) for d in lists]
        sizes, counts = ([array(d[i], "uint32") for d in lists] for i in (1, 3))
        distinct, word = np.unique(np.concatenate(words), return_inverse=True)
        key = np.repeat(word, np.concatenate(sizes)) * s.contexts + np.concatenate(contexts)
        entry, where = np.unique(key, return_inverse=True)
        c = _sum_by(where, np.concatenate(counts), len(entry))
        return words, contexts, word, where, len(distinct), *np.divmod(entry, s.contexts), c

    def state(shard: int, sweep: int, c, context, sizes, alone, single, t, guests, parent) -> dict:
        sums = np.r_[single + np.bincount(context, t, s.contexts).astype("int64"), guests.sum(), parent.sum(), (guests > 0).sum()]
        small = (x.astype("uint32") for x in (c, sizes, alone, t, guests, parent))
        return row(-1 - sweep, shard, sums, steps_of(context), single, *small)

    def begin(table: pa.Table) -> pa.Table:
        """One table for every entry. Customers that are alone keep theirs, so only the other entries are seated anew."""
        *_, size, owner, context, c = merged(table.column("data").to_pylist())
        many, one = c > 1, c == 1
        guests = _sum_by(owner, c > 0, size)
        return pa.Table.from_pylist([state(
            int(table.column("shard")[0].as_py()), 0, c[many], context[many], np.bincount(owner[many], minlength=size),
            _sum_by(owner, one, size), _sum_by(context, one, s.contexts), np.ones(many.sum(), "int64"), guests, np.minimum(guests, 1),
        )], blob)

    def sweep_with(number: int, sums: np.ndarray):
        """Seat all shards' customers once, given the tables of all data."""
        all_guests, all_tables, vocabulary = sums[s.contexts :]
        free = (s.parent_strength + s.parent_discount * all_tables) / (vocabulary + 1)

        def sweep(batches):
            for batch in batches:
                for shard, d in zip(batch.column("shard").to_pylist(), batch.column("data").to_pylist(), strict=True):
                    context, single = contexts_in(d[1]), array(d[2], "int64")
                    c, sizes, alone, _, guests, parent = (array(x, "uint32").astype("int64") for x in d[3:9])
                    owner, rng = np.repeat(np.arange(len(sizes)), sizes), np.random.default_rng([shard, number])
                    p = (guests - s.parent_discount * parent + free) / (s.parent_strength + all_guests)
                    t = seat(c, (s.strength + s.discount * sums[context]) * p[owner], s.discount, rng)
                    guests = alone + _sum_by(owner, t, len(sizes))
                    parent = seat(guests, np.full(len(guests), free), s.parent_discount, rng)
                    new = state(shard, number, c, context, sizes, alone, single, t, guests, parent)
                    if number > s.unused_sweeps:  # what scoring needs: the sum of all tables, then both counts of each sweep
                        tables = t + (array(d[9], "uint32") if len(d) > 9 else 0)
                        new["data"] += [packed(tables.astype("uint32")), *d[10:], *new["data"][7:9]]
                    yield pa.RecordBatch.from_pylist([new], blob)

        return sweep

    def tables_of(states: DataFrame) -> np.ndarray:
        totals = added_up(states, 0)
        return totals if len(totals) else np.zeros(s.contexts + 3, "int64")

    by_word = lists.where("shard >= 0")
    states, sums = stored(by_word.groupBy("shard").applyInArrow(begin, schema), "seats-0"), []
    totals = tables_of(states)
    for number in range(1, s.unused_sweeps + kept + 1):
        before = states
        states = stored(before.mapInArrow(sweep_with(number, totals), schema), f"seats-{number}")
        discard(before)
        totals = tables_of(states)
        if number > s.unused_sweeps:
            sums.append(totals)
    seated = by_word.unionByName(states.withColumn("data", F.slice("data", 10, 1 + 2 * kept)))
    sums, vocabulary = np.stack(sums), int(sums[0][-1])

    def answer(table: pa.Table) -> pa.Table:
        """What each chunk needs to know about its entries."""
        shard = int(table.column("shard")[0].as_py())
        rows = sorted(zip(table.column("chunk").to_pylist(), table.column("data").to_pylist(), strict=True), key=lambda r: -r[0])
        lists, (seen,) = [d for chunk, d in rows if chunk >= 0], [d for chunk, d in rows if chunk < 0]
        words, contexts, word, where, size, owner, _, c = merged(lists)
        total, seats = _sum_by(owner, c, size), kept * np.minimum(c, 1)
        seats[c > 1] = array(seen[0], "uint32")
        above, out, w, e = [array(d, "uint32") for d in seen[1:]], [], 0, 0
        for (chunk, _), a, b in zip(rows, words, contexts, strict=False):  # the seats come last
            mine, entries = word[w : w + len(a)], where[e : e + len(b)]
            w, e = w + len(a), e + len(b)
            out.append(row(chunk, shard, *(x.astype("uint32") for x in (
                total[mine], np.stack([x[mine] for x in above]), c[entries], seats[entries]))))
        return pa.Table.from_pylist(out, blob)

    answers = seated.groupBy("shard").applyInArrow(answer, schema)
    n = int(customers.sum())

    def score_chunk(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table.column("shard").to_pylist(), table.column("data").to_pylist(), strict=True), key=lambda r: r[0])
        ids, null, known, lengths, steps, context, entries, _ = (
            array(d, k) for d, k in zip(rows[0][1], ("int64", "bool", "bool", "int64", "int32", "uint16", "uint32", "int64"), strict=True)
        )
        total, above, c, seats = (
            np.concatenate([array(d[i], "uint32").reshape(size, -1) for _, d in rows[1:]], axis=1)
            for i, size in enumerate((1, 2 * kept, 1, 1))
        )
        where, context = np.cumsum(steps, dtype="int64"), np.cumsum(context, dtype="uint16")
        total, p = total[0].astype("int64"), kept * c[0].astype("int64") - s.discount * seats[0]
        for k in range(kept):
            guests, tables = sums[k, s.contexts : s.contexts + 2]
            base = (s.parent_strength + s.parent_discount * tables) / (vocabulary + 1)
            parent = (above[2 * k] - s.parent_discount * above[2 * k + 1] + base) / (s.parent_strength + guests)
            p += (s.strength + s.discount * sums[k, context]) * np.repeat(parent, entries)
        p /= kept * (s.strength + customers[context])
        plain = np.repeat(np.log10(total + 0.1), entries)
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": pa.array(ids, mask=null), "trained": known, "n_tokens": lengths,
            "n_known": np.add.reduceat(np.repeat(total > 0, entries)[where].astype("int64"), starts),
            "train_tokens": np.full(len(ids), n),
            "base_score": np.add.reduceat(plain[where], starts) - lengths * np.log10(n + 0.1 * (vocabulary + 1)),
            "score": np.add.reduceat(np.log10(p)[where], starts),
        })

    return chunks.unionByName(answers).groupBy("chunk").applyInArrow(
        score_chunk, "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
