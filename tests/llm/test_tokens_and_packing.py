from collections import Counter, defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from simkit.llm import packing, token_files
from simkit.llm.elias_fano import EliasFano
from simkit.llm.tokens import Encoder


_tokenizer = lru_cache(Tokenizer.from_str)


def _ids(tokenizer, text):
    return np.array(_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_elias_fano_selects_every_value():
    values = np.sort(np.random.default_rng(1).integers(-50, 10**7, 3000)).tolist()
    for case in ([], [7], [5, 5, 5], [-3, 0, 10**12], values):
        coded, _ = EliasFano.read(EliasFano.of(case).to_bytes())
        assert coded.decode().tolist() == case
        assert [coded[i] for i in range(len(case))] == case


def test_encoder_agrees_with_the_tokenizer(tokenizer):
    signs = ["a", "B", "É", "é", " ", "\t", "\n", "\x1c", "\x85", "'s", "Σ", "1", "½", "!", "漢", "😀", "İ", "‍", "<|endoftext|>", "<|startoftext|>"]
    rng, encoder = np.random.default_rng(0), Encoder(tokenizer)
    texts = ["".join(rng.choice(signs, rng.integers(12))) for _ in range(1500)]
    assert encoder.encode(texts, 2) == [_ids(tokenizer, text).tobytes() for text in texts]


def test_token_files_round_trip(spark, docs, tokenizer, scratch):
    token_files.write(docs, f"{scratch}/files", tokenizer)
    expected, start = [], 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    for row in rows:
        ids = _ids(tokenizer, row.text)
        expected.append((row.doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert Counter(map(tuple, token_files.read(spark, f"{scratch}/files").collect())) == Counter(expected)


def test_windows_hold_every_token_once(docs, tokenizer):
    pieces = packing.pack(docs, tokenizer, window=64).collect()
    texts = {row.doc_id: _ids(tokenizer, row.text) for row in docs.collect()}
    windows, length = defaultdict(list), Counter()
    for p in pieces:
        ids = texts[p.doc_id][p.start : p.start + p.length]
        assert (crc32(ids), ids.tobytes(), len(texts[p.doc_id])) == (p.ids_crc32, bytes(p.ids), p.doc_tokens)
        windows[p.sequence_id].append((p.offset, p.length))
        length[p.doc_id] += p.length
    assert length == Counter({i: len(t) * (2 if i == 3 else 1) for i, t in texts.items()})
    for parts in windows.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 64 and end & (end - 1) == 0


def test_every_window_holds_neighbours_of_its_own_seed(spark, tokenizer):
    """Made-up texts of four topics, whose words and so whose places in the order are mixed."""
    rng = np.random.default_rng(4)
    topics = [f"{a}{b}" for a in "bdfg" for b in ("ack", "ill", "ood", "ant", "end", "ump", "ask", "oat", "ine", "ear")]
    rows = [(i, " ".join(rng.choice(topics[i % 4 * 10 : i % 4 * 10 + 10], 12)) + f" {rng.integers(10**6)}") for i in range(240)]
    windows = defaultdict(list)
    for p in packing.pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), tokenizer, window=128).collect():
        windows[p.sequence_id].append((p.offset, p.doc_id % 4))
    mixed = sum(len({topic for _, topic in parts}) > 1 for parts in windows.values())
    # Only where a topic has run out, and in what is left at the end, may another one follow.
    assert len(windows) > 30 and mixed <= 6


def test_empty_tables(docs, tokenizer):
    assert packing.pack(docs.limit(0), tokenizer).count() == 0
