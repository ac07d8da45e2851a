"""Vectorised hashing of words and word runs over Arrow text columns.

Words are runs of anything but the six ASCII white-space characters, so a
text can be cut on its UTF-8 bytes. Every hash is a polynomial over 64-bit
integers: with prefix sums, the value of any run of words costs two
look-ups, however long the run is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Maps the bytes of A-Z to a-z and leaves all others as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 2 ** 64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        tables = []
        for base in (_BASE, _UNDO):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers = tables[0], tables[1]
    return _powers[0][:n], _powers[1][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each values[start:end]; equal runs have equal hashes wherever they stand."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of some consecutive texts.

    ``data`` holds the texts' bytes and ``bounds`` where each text begins in
    them; ``first`` is the index of each text's first word. Both have one
    entry more than there are texts.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def run_ends(self, length: int) -> np.ndarray:
        """Which words begin a run of ``length`` words that stays within their text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(len(self.starts)) + length <= last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 bounds of its texts; null counts as empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    return np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, dtype=np.uint8), bounds


def slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (from, to, bytes, bounds) of about ``max_bytes``, each of whole texts.

    Working arrays are several times the size of the text, so this bounds
    what a task holds at once by the longest single text.
    """
    if not len(column):
        return
    data, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1)
        yield at, to, data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        at = to


def words_of(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Find and hash every word; with ``lower``, A-Z count as a-z."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    space = np.concatenate([[True], SPACES[data], [True]])
    inside = ~space[1:-1]
    starts = np.flatnonzero(inside & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (space[2:] | edge[1:])) + 1
    if lower:
        data = LOWER[data]
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds),
                 run_hashes(_BYTES[data], starts, ends))
