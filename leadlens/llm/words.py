"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy.

A column's bytes are hashed in place: a running sum of ``value(byte) * B**i``
gives each word's polynomial hash from two of its entries, so no word becomes
a Python object.  Equal words have equal hashes wherever they stand; all
arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STEP = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(n, base)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


@dataclass
class Words:
    """Words of some rows: row ``r`` has the words ``bounds[r]:bounds[r + 1]``."""

    first: int           # the first row's place in its batch
    hashes: np.ndarray   # uint64, one per word
    bounds: np.ndarray
    starts: np.ndarray   # byte range of each word in ``data``
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # byte range of each row in ``data``

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every ``size`` consecutive words of a row, and the first one's index."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = self.hashes[:n].copy()
        for j in range(1, size):
            h *= STEP
            h += self.hashes[j:n + j]
        left = np.repeat(self.bounds[1:], np.diff(self.bounds))[:n] - np.arange(n)
        at = np.flatnonzero(left >= size)
        return mixed(h[at]), at

    def row_of(self, at: np.ndarray) -> np.ndarray:
        """The row that each word index lies in."""
        return np.searchsorted(self.bounds, at, "right") - 1


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of runs of whole rows of about ``most`` bytes; null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def hashed_words(column: pa.Array, lower: bool = False, most: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a text column, slice by slice; ``lower`` reads A-Z as a-z."""
    for first, data, offsets in text_slices(column, most):
        n = len(data)
        space = SPACE[data]
        before, after = np.ones(n, bool), np.ones(n, bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        filled = np.flatnonzero(np.diff(offsets))
        before[offsets[filled]] = True
        after[offsets[filled + 1] - 1] = True
        starts = np.flatnonzero(~space & before)
        ends = np.flatnonzero(~space & after) + 1
        power, inverse = _powers_to(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWER if lower else _VALUES)[data] * power[:n], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(first, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)
