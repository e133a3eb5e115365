"""Words of texts as 64-bit hashes, computed on whole Arrow batches at once.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab, form
feed and carriage return. Every byte of a word adds a random 64-bit value times a power of
an odd base, so a running sum gives the hash of every word without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; one-to-one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeded(x: np.ndarray, seed: int) -> np.ndarray:
    """An independent hash of 64-bit hashes for every seed."""
    return mix(x ^ np.uint64((seed + 1) * _BASE & _MASK))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class Words(NamedTuple):
    """Word hashes of several texts in a row; text i has hashes[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray  # in bytes

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text (NULL: no words); ``lower`` folds A-Z to a-z."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(ends[0]))
    ends = ends - ends[0]
    inner = ~_SPACE[data]
    cut = np.zeros(size + 1, bool)
    cut[ends] = True
    first, last = inner.copy(), inner.copy()
    first[1:] &= ~inner[:-1] | cut[1:-1]
    last[:-1] &= ~inner[1:] | cut[1:-1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    power, inverse = _power_tables(size)
    sums = np.cumsum((_LOWER_BYTE if lower else _BYTE)[data] * power, dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return Words(mix((sums[stops] - before) * inverse[starts]), np.searchsorted(starts, ends), stops + 1 - starts)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about SLICE_BYTES of text, to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words inside one text, and the position of its first word."""
    h, n = words.hashes, len(words.hashes)
    if n < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n - length + 1, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + h[k:n - length + 1 + k]
    stop = np.repeat(words.offsets[1:], np.diff(words.offsets))
    at = np.flatnonzero(np.arange(n - length + 1) + length <= stop[:n - length + 1])
    return mix(total[at]), at
