"""Elias-Fano coding of rising integers, with select.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each: the low bits
are packed side by side, and the high bits are written in unary, one set bit per
value. The place of every 512th set bit is kept too, so that one value is found
by reading a few bytes.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = "<4q"
STRIDE = 512


class EliasFano:
    """A coded sequence; ``[i]`` selects one value and ``decode`` returns all."""

    def __init__(self, n: int, base: int, width: int, samples: np.ndarray, high: np.ndarray, low: np.ndarray):
        self.n, self.base, self.width, self.samples, self.high, self.low = n, base, width, samples, high, low

    @classmethod
    def of(cls, values) -> EliasFano:
        """Code a sequence of 64-bit integers that never falls."""
        values = np.asarray(values, "int64")
        base = int(values[0]) if len(values) else 0
        gaps = (values - base).astype("uint64")
        width = max(0, (int(gaps[-1]) // len(gaps)).bit_length() - 1) if len(gaps) else 0
        ones = (gaps >> np.uint64(width)).astype("int64") + np.arange(len(gaps))
        bits = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, "uint8")
        bits[ones] = 1
        low = (gaps[:, None] >> np.arange(width, dtype="uint64") & np.uint64(1)).astype("uint8")
        return cls(
            len(values), base, width, ones[::STRIDE].astype("<i8"),
            np.packbits(bits, bitorder="little"), np.packbits(low.ravel(), bitorder="little"),
        )

    def to_bytes(self) -> bytes:
        return struct.pack(_HEAD, self.n, self.base, self.width, len(self.high)) + b"".join(
            part.tobytes() for part in (self.samples, self.high, self.low)
        )

    @classmethod
    def read(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence that begins at byte ``at``, and the byte after it."""
        n, base, width, high = struct.unpack_from(_HEAD, data, at)
        at += struct.calcsize(_HEAD)
        parts = []
        for kind, count in (("<i8", -(-n // STRIDE)), ("uint8", high), ("uint8", -(-n * width // 8))):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        return cls(n, base, width, *parts), at

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        place = int(self.samples[i // STRIDE])
        left = i % STRIDE
        byte = place // 8
        bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
        bits[: place % 8] = 0
        while (found := int(bits.sum())) <= left:
            left, byte = left - found, byte + 64
            bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
        high = byte * 8 + int(np.flatnonzero(bits)[left]) - i
        first = i * self.width
        low = np.unpackbits(self.low[first // 8 : (first + self.width) // 8 + 1], bitorder="little")
        low = low[first % 8 : first % 8 + self.width]
        return self.base + (high << self.width) + sum(int(b) << k for k, b in enumerate(low))

    def decode(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, bitorder="little")[: self.n * self.width].reshape(self.n, self.width)
        return self.base + (high << self.width) + low.astype("int64") @ (1 << np.arange(self.width, dtype="int64"))
