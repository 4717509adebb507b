"""Words and hashes of whole text columns as numpy arrays.

A column of texts is one run of UTF-8 bytes with offsets.  Working on that run
instead of on strings keeps per-word work out of Python.  Columns are cut into
slices of 256 KiB, between texts, so memory stays small; one longer text is a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
ROWS_AT_ONCE = 1024
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
IS_WHITE = np.isin(BYTES, [9, 10, 11, 12, 13, 32])
IS_SIGN = (BYTES > 32) & (BYTES < 127) & ~np.isin(LOWER, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, x)])) for x in (BASE, _INVERSE))


class Texts:
    """Some texts: their bytes joined, and where each one starts (``offsets``, one more than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def hashes(self, lower: bool = True) -> Hashes:
        return Hashes(LOWER[self.data] if lower else self.data)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each run of bytes that aren't ASCII whitespace."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~IS_WHITE[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1


    def bare_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`words`, without up to three ASCII signs (no letters or digits) at either end of a word."""
        starts, ends, text = self.words()
        for _ in range(3):
            ends = ends - ((ends - starts > 1) & IS_SIGN[self.data[ends - 1]])
            starts = starts + ((ends - starts > 1) & IS_SIGN[self.data[starts]])
        return starts, ends, text


class Hashes:
    """64-bit hashes of any stretches of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverses = _powers(max(18, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cuts a string column into slices: first row, row after the last, texts.  Nulls are empty texts."""
    step = ROWS_AT_ONCE if most == SLICE_BYTES else max(1, len(column))
    for base in range(0, len(column), step):
        part = pc.fill_null(column.slice(base, step).cast(pa.large_string()), "")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(part):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield base + at, base + end, Texts(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end


def shingles(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``n`` neighbouring words of one text, and the number of their first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(text[n - 1 :] == text[: len(text) - n + 1])
    total = np.zeros(len(first), dtype=np.uint64)
    for i in range(n):
        total = total * BASE + words[first + i]
    return mixed(total), first
