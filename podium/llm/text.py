"""Word, line and n-gram hashing over Arrow text columns, vectorised with numpy.

A task receives Arrow batches of documents. :func:`blocks` hands them on in blocks of bounded
size (a longer document is a block of its own), and :class:`Block` finds words, lines and their
64-bit hashes from the UTF-8 bytes without a Python loop over words. Words never cross documents;
a null text has no bytes.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once: arrays over them stay in a core's cache. It bounds working memory, not what is read.
BLOCK_BYTES = 150_000

#: glibc has ``malloc_trim``; other C libraries do without.
_C_LIBRARY = ctypes.CDLL(None) if os.name == "posix" else None

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true inside the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Separators of words that may hold any visible character.
SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Separators of words made of ASCII letters and anything beyond ASCII.
NON_LETTERS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: ASCII letters, and ASCII signs that never share a token with a letter beside them.
LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
SIGNS = byte_set((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash.

    Getting memory for a large array takes longer than the arithmetic, so all steps share two.
    """
    shifted = x >> np.uint64(30)
    x = x ^ shifted
    for factor, bits in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        x *= np.uint64(factor)
        np.right_shift(x, np.uint64(bits), out=shifted)
        x ^= shifted
    return x


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def release_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks, and Arrow and the C library keep it for later."""
    pa.default_memory_pool().release_unused()
    if hasattr(_C_LIBRARY, "malloc_trim"):
        _C_LIBRARY.malloc_trim(0)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice record batches so that each slice holds at most ``size`` bytes of text or one row; memory is released at the end."""
    for batch in batches:
        offsets = text_buffers(batch.column(column))[1]
        start, n = 0, batch.num_rows
        while start < n:
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), n)
            yield batch.slice(start, end - start)
            start = end
    release_memory()


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the offset of each row in them, starting at 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(rows):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[rows[0] : rows[-1]], rows - rows[0]


class Block:
    """The bytes of some documents with their words and lines as arrays of positions."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_buffers(column)
        self.rows = len(self.offsets) - 1
        self._sums: dict[bool, np.ndarray] = {}

    def spans(self, separators: np.ndarray, cuts: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each maximal run of bytes outside ``separators``.

        With ``cuts``, two tables, runs also end where a byte of one table meets one of the other.
        """
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        inside[:-1] = ~separators[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        if cuts:
            one, other = cuts[0][self.data], cuts[1][self.data]
            begins[1:-1] |= (one[:-1] & other[1:]) | (other[:-1] & one[1:])
        begins[self.offsets] = inside[self.offsets]
        begins[-1] = False
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(inside[:-1] & (begins[1:] | ~inside[1:])) + 1
        return starts, ends, self.row_of(starts)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Row of each of some ascending byte positions."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(self.rows), counts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
        """64-bit hash of the bytes of each span; with ``fold`` A-Z count as a-z."""
        up, down = _power_tables(len(self.data) + 1)
        if fold not in self._sums:
            sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.take(_byte_values(fold), self.data, out=sums[1:], mode="clip")
            sums[1:] *= up[: len(self.data)]
            np.cumsum(sums[1:], out=sums[1:])
            self._sums[fold] = sums
        sums = self._sums[fold]
        found, other = sums[ends], sums[starts]
        found -= other
        found *= np.take(down, starts, out=other, mode="clip")
        np.subtract(ends, starts, out=other.view(np.int64))
        found += other
        return mix(found)

    def per_row(self, positions_or_rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count, or sum of ``weights``, per row."""
        return np.bincount(positions_or_rows, weights, minlength=self.rows).astype(np.int64)


def ngrams(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within a row, and the index of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = mix(out * _BASE + hashes[k : len(hashes) - n + 1 + k])
    first = np.flatnonzero(rows[: len(rows) - n + 1] == rows[n - 1 :])
    return out[first], first
