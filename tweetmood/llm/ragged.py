"""Arrow text columns as flat NumPy arrays: bytes, words and word hashes.

Python tasks receive texts in Arrow batches.  Working on the batch's byte
buffer instead of one string at a time keeps the work per word at a few
machine operations.  All arrays here cover a *block* of whole texts, so the
memory they take follows the block size, not the partition (a text longer
than a block gets a block of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; small enough for the CPU caches.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each."""
    first, last = 0, len(offsets) - 1
    while first < last:
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), last)
        yield first, end
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalizer of multiplications and shifts)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    """A 64-bit code for each byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64; the table grows by doubling."""
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        table = np.ones(1, np.uint64)
        while len(table) < n:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        if len(table) <= 4 * BLOCK_BYTES:
            _POWERS[base] = table
    return table[:n]


class Words:
    """The words of a block of texts.

    ``start`` and ``end`` are byte positions within the block, ``hash`` is a
    64-bit hash of each word's bytes, and ``first[i]:first[i + 1]`` are the
    words of text i.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: np.ndarray | None = None):
        """``word_bytes``: which of the 256 byte values belong to words; ``fold``: what each byte counts as."""
        low = int(offsets[0])
        self.data = data[low : int(offsets[-1])]
        self.offsets = offsets - low
        inside = word_bytes[self.data]
        n = len(inside)
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        codes = _byte_codes() if fold is None else _byte_codes()[fold]
        self._codes = codes

    @property
    def hash(self) -> np.ndarray:
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._codes[self.data] * _powers(_BASE, n), out=sums[1:])
        inverse = _powers(pow(_BASE, -1, 1 << 64), n)
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])


def joined_words(words: Words, word_bytes: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The folded bytes of all words with one blank after each (a text's last word may lack it).

    Also returns, for each byte position of the block and its end, where it went.
    """
    inside = word_bytes[words.data]
    kept = inside.copy()
    kept[words.end[words.end < len(kept)]] = True
    return np.where(inside, fold[words.data], 32)[kept].astype(np.uint8), np.concatenate([[0], np.cumsum(kept)])


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the byte values in the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


def lower_ascii() -> np.ndarray:
    """Folds A-Z to a-z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table
