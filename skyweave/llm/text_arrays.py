"""Texts as flat byte arrays: word bounds and 64-bit hashes of word spans.

Tasks receive texts in Arrow batches.  The functions here look at all texts of
a slice at once with numpy, so no Python object is made per word.  A word is a
maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Hashes depend only on the bytes hashed, so they agree
across tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 5
_UNBASE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_odd(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random odd 64-bit numbers."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


_BYTE = random_odd(256, 17)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, length: int) -> np.ndarray:
    if len(_powers[which]) < length:
        base = _BASE if which == "up" else _UNBASE
        steps = np.full(max(length, SLICE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:length]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal spans hash alike anywhere."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=total[1:])
    shift = _power("down", len(values) + 1)[starts]
    length = (ends - starts).astype(np.uint64)
    return mix((total[ends] - total[starts]) * shift + length * np.uint64(0xD6E8FEB86659FD93))


def add_up(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` between each two neighbouring bounds."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Texts:
    """Some texts: their bytes, and where texts, words and each text's words begin."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        data = self.data
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        return span_hashes(_BYTE[data], self.starts, self.ends)

    def owners(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, text) of every run of ``window`` words inside one text."""
        counts = np.maximum(np.diff(self.word_bounds) - window + 1, 0)
        owner = np.repeat(np.arange(len(counts)), counts)
        before = np.cumsum(counts) - counts
        return np.arange(len(owner)) - before[owner] + self.word_bounds[owner], owner


def split_words(column: pa.Array, gap: np.ndarray = GAP) -> Texts:
    """The texts of a binary column, split at the bytes that ``gap`` marks; null counts as empty."""
    column = column.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Texts(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = batch.column(column).fill_null(b"").cast(pa.large_binary())
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset:lengths.offset + batch.num_rows + 1]
        at = 0
        while at < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[at] + most_bytes, "right")) - 1
            stop = min(max(stop, at + 1), batch.num_rows)
            yield batch.slice(at, stop - at)
            at = stop
