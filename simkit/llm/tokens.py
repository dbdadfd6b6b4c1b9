"""Encode texts with a public tokenizer file, each distinct word only once where possible."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer, pre_tokenizers

WORD_BPE = "word_bpe_49k.json"
#: Distinct words, and parts of words, whose ids a task remembers before it starts anew.
REMEMBERED = 1_000_000


def read_tokenizer(folder: str | None = None, name: str = WORD_BPE) -> str:
    """The content of a tokenizer file (a few MB), to be sent to the tasks. Default folder: $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _pattern(spec: dict):
    """The pattern whose matches are encoded one by one, or None if the tokenizer works otherwise."""
    steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
    first, *rest = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
    if steps == ["NFC", "Replace", "Lowercase"] and rest == [level] and first["type"] == "Split":
        if first["behavior"] == "Removed" and first["invert"] and "Regex" in first["pattern"]:
            return regex.compile(first["pattern"]["Regex"])
    return None


class Encoder(dict):
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    Byte-level tokenizers that only lower-case and then encode the matches of a
    pattern one by one give the same ids word by word, which allows remembering
    words and their parts. Any other tokenizer gets whole texts, and so does this
    one where a text may name an added token, which has an id of its own.
    """

    def __init__(self, content: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(content)
        spec = json.loads(content)
        self.pattern, self.model, self.letters = _pattern(spec), self.tokenizer.model, {}
        added = spec.get("added_tokens") or []
        if any(token["normalized"] for token in added):  # such names are sought in the changed text
            self.pattern = None
        self.names = [token["content"] for token in added]
        # Byte-level models write each byte as a character of its own.
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        for code in (*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x10000, 64), *range(0x10000, 0x110000, 4096)):
            self.letters.update(zip(chr(code).encode(), level.pre_tokenize_str(chr(code))[0][0], strict=True))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word.isascii() and word.isalpha():
            parts = [word.lower()]
        else:  # capital sigma would take another form at the end of a word
            parts = self.pattern.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())
        ids = self[word] = b"".join([self.get(part) or self._add(part) for part in parts])
        return ids

    def _add(self, part: str) -> bytes:
        plain = part.isascii() and part.isprintable()
        letters = part if plain else part.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        ids = self[part] = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return ids

    def encode(self, texts: list[str | None], end: int | None = None) -> list[bytes]:
        """The ids of each text, none for null, and then ``end``."""
        last = b"" if end is None else end.to_bytes(4, "little")
        whole = [i for i, text in enumerate(texts) if not self.pattern or text and any(name in text for name in self.names)]
        found = self.tokenizer.encode_batch([texts[i] or "" for i in whole], add_special_tokens=False) if whole else []
        ids = {i: array("I", one.ids).tobytes() for i, one in zip(whole, found, strict=True)}
        return [
            (ids[i] if i in ids else b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))) + last
            for i, text in enumerate(texts)
        ]


@lru_cache(maxsize=1)
def worker_encoder(content: str) -> Encoder:
    """The encoder of this Python process. Spark reuses its workers, so words met in one task are known to the next."""
    return Encoder(content)
