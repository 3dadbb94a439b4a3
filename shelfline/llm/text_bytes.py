"""Vectorised hashing of text held in Arrow columns.

Texts are hashed as UTF-8 bytes with a polynomial modulo 2**64 whose prefix
sums give the hash of any stretch in constant time. Equal stretches always get
equal hashes, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(name: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    table = _tables.get(name)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1024)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = _tables[name] = np.cumprod(table, dtype=np.uint64)
    return table


class Hashed:
    """A sequence of 64-bit symbols from which any stretch can be hashed."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * _powers("up", _BASE, n + 1)[:n], dtype=np.uint64, out=self.sums[1:])
        self.down = _powers("down", _INVERSE, n + 1)

    def stretch(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of symbols[start:end] for each pair."""
        value = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mix(value + (ends - starts).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))

    def windows(self, length: int) -> np.ndarray:
        """Hash of every stretch of ``length`` symbols, by its start."""
        n = len(self.sums) - length  # starts, the last window included
        if n <= 0:
            return np.zeros(0, np.uint64)
        value = (self.sums[length:] - self.sums[:n]) * self.down[:n]
        return mix(value + np.uint64(length * 0xD1B54A32D192ED03 % (1 << 64)))


def hash_bytes(data: np.ndarray) -> Hashed:
    return Hashed(_SYMBOLS[data])


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text.

    Yields (first row, end row, bytes, offsets): the rows' texts one after the
    other and where each starts, with the total length last. A NULL text is
    empty. A text longer than the limit comes alone and whole.
    """
    texts = pc.fill_null(batch.column(column), "")
    if not pa.types.is_string(texts.type):
        texts = texts.cast(pa.string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32, n + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as runs of bytes other than space and tab to carriage return.

    Returns starts, ends and, for each text, the index of its first word, with
    the number of words last. Words never reach over the end of a text.
    """
    n = len(data)
    inner = np.empty(n + 1, bool)
    np.logical_not(_IS_SPACE[data], out=inner[:n])
    inner[n] = False
    first = inner[:n].copy()
    first[1:] &= ~inner[:n - 1]
    last = inner[:n] & ~inner[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    first[cuts] = inner[cuts]
    last[cuts - 1] = inner[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from the texts' first items."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def runs_covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n positions lie in [start, start + length) of any start."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(starts + length, n), minlength=n + 1)
    return np.cumsum(change[:n]) > 0
