"""Find stretches of a text that repeat themselves, such as a sentence said five times in a row.

A run is a stretch of words with a period: words that far apart are equal. It
spans its period twice at least, and no neighbouring word continues it. Runs are
found on diagonals: all places where a word equals the one ``period`` words later.
How long a run's diagonal must be follows from its period, so short word grams
taken at regular places are enough to seed every run, and only grams of the same
text at a fitting distance are paired. A seed is extended in both directions
unless its diagonal is already covered that far.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simkit.llm.common import with_computed, words_of

#: Words of the shortest run.
LEAST = 12
#: Distinct words that a task numbers before it starts anew.
REMEMBERED = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items two arrays share."""
    done, size, end = 0, 32, min(len(a), len(b))
    while done < end:
        differ = a[done : min(done + size, end)] != b[done : min(done + size, end)]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, size = done + len(differ), 4 * size
    return end


def _steps(gram: int):
    """Least and greatest period that grams of this length seed, and the distance of the places to seed from.

    The diagonal of a run with period q has max(12 - q, q) places at least, so
    one of them is a multiple of the distance and begins a whole gram.
    """
    return [(1, 7, 3), (8, 15, 5)] if gram == 4 else [(2 * gram, 4 * gram - 1, gram + 1)]


def find_runs(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs, sorted, in numbered words of one text after another.

    ``text`` numbers the text of each word. Between texts stands a number that
    occurs only once.
    """
    runs: dict[tuple[int, int], int] = {}
    hashed = (words.astype("uint64") * _MIX) ^ (text.astype("uint64") * np.uint64(0xD6E8FEB86659FD93))
    hashed = (hashed ^ (hashed >> np.uint64(32))) * _MIX
    longest, gram = int(np.bincount(text).max(initial=0)) if len(text) else 0, 4
    for k in (1, 2):  # hashes of two, then four words
        hashed = (hashed[:-k] * np.uint64(3) ^ (hashed[k:] >> np.uint64(7))) * _MIX
    places = np.arange(len(hashed))
    while len(places) > 1 and (gram == 4 or 4 * gram <= longest):
        # Places of equal grams side by side, in rising order; what occurs once can't repeat as part of a longer gram.
        order = np.argsort(hashed[places], kind="stable")
        group = np.cumsum(np.diff(hashed[places][order], prepend=hashed[places[order[0]]]) != 0)
        often = np.bincount(group)[group] > 1
        place, group = places[order][often], group[often]
        key = group * (len(words) + 4 * gram) + place
        for low, high, step in _steps(gram):
            # Inside a run with a short period, equal grams only tell of that run again.
            reach = np.zeros(len(words), "int64")
            for (start, end), period in runs.items():
                if period <= gram:
                    np.maximum(reach[start:end], end, out=reach[start:end])
            seeds = np.flatnonzero((place % step == 0) & (reach[place] < place + high + gram))
            first, last = np.searchsorted(key, key[seeds] + low), np.searchsorted(key, key[seeds] + high, "right")
            times = last - first
            a = np.repeat(place[seeds], times)
            b = place[np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(a))]
            new = reach[a] < b + gram
            a, lag = a[new], (b - a)[new]
            covered: dict[int, int] = {}
            order = np.lexsort((a, lag))
            for at, period in zip(a[order].tolist(), lag[order].tolist(), strict=True):
                if at < covered.get(period, 0):
                    continue
                right = at + _equal(words[at:], words[at + period :])
                left = at - _equal(words[:at][::-1], words[period : at + period][::-1])
                covered[period] = right
                if right + period - left >= max(LEAST, 2 * period):
                    runs.setdefault((left, right + period), period)  # periods rise, so the smallest one stays
        again = np.zeros(len(words) + gram, "bool")
        again[place] = True
        places = np.sort(place)
        places = places[again[places + gram]]
        hashed = (hashed[:-gram] * np.uint64(3) ^ (hashed[gram:] >> np.uint64(7))) * _MIX
        places, gram = places[places < len(hashed)], 2 * gram
    return sorted((start, end, period) for (start, end), period in runs.items())


def collapse(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the runs of every whole text, and the text with each run cut to its first period.

    New columns: ``n_words``, ``runs`` (structs of ``start, length, period`` in
    words from 0, by start, then period) and ``collapsed`` (the words left,
    joined by single spaces). Words are split at ASCII white space and compared
    exactly. Null and empty texts have no words and no runs; repeated rows are
    each handled on their own. Input columns with the new names are replaced.
    """
    numbers = _Numbers()

    def compute(batch):
        if len(numbers) > REMEMBERED:
            numbers.clear()
        texts = [words_of(text) for text in batch.column("text").to_pylist()]
        sizes = np.array([len(words) + 1 for words in texts])
        starts = np.cumsum(sizes) - sizes
        row = np.fromiter(map(numbers.__getitem__, chain.from_iterable([*words, None] for words in texts)), "int64", sizes.sum())
        row[starts + sizes - 1] = -1 - np.arange(len(texts))
        text = np.repeat(np.arange(len(texts)), sizes)
        found: list[list[dict]] = [[] for _ in texts]
        for start, end, period in find_runs(row, text):
            i = int(text[start])
            found[i].append({"start": start - int(starts[i]), "length": end - start, "period": period})
        left = []
        for words, runs in zip(texts, found, strict=True):
            if runs:
                stays = np.ones(len(words), "bool")
                for run in runs:
                    stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            left.append(b" ".join(words).decode())
        return sizes - 1, found, left

    return with_computed(docs, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string", compute, keep)


def summary(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one and digests of all runs and of the collapsed text.

    Columns: ``doc_id, n_runs``; ``start, length, period, exponent_milli`` of the
    longest run (ties: smallest start, then period; null without runs);
    ``runs_sha256`` over one line ``start,length,period`` for each run, and
    ``collapsed_sha256``.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    best = F.array_min(ranked)
    found = collapse(docs.select("doc_id", "text"), keep=["doc_id"])
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), (-best["less"]).alias("length"),
        best["period"].alias("period"), F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
