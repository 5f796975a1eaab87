"""Words, characters and lines of whole Arrow text columns as numpy arrays.

A word is a run of characters other than the six ASCII blanks (space, tab,
line feed, vertical tab, form feed, carriage return).  The functions work on
the UTF-8 bytes of many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_LONG_WORD = 256


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each piece (one row at least)."""
    for batch in batches:
        sizes = np.diff(_flat(batch.column(column))[1])
        piece = np.cumsum(sizes) // max_bytes
        bounds = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(bounds, bounds[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each row in them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, dtype=np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (a one-to-one mapping)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring ``bounds``."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Texts:
    """The texts of one Arrow column.

    ``data`` holds their bytes without separators, row i between ``offsets[i]``
    and ``offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        data, offsets = _flat(column)
        return cls(_LOWER[data] if lower else data, offsets)

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~_BLANK[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = np.flatnonzero(np.diff(self.offsets))
        begins, ends = self.offsets[full], self.offsets[full + 1] - 1
        first[begins] = inside[begins]
        last[ends] = inside[ends]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        """Where each word starts in ``data``."""
        return self._bounds[0]

    @property
    def ends(self) -> np.ndarray:
        """Where each word ends in ``data``."""
        return self._bounds[1]

    @cached_property
    def rows(self) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        at, left = self.starts, self.ends - self.starts
        h = mixed(left.astype(np.uint64) ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)]) * np.uint64(0x9E3779B97F4A7C15))
        for i in np.flatnonzero(left > _LONG_WORD):
            h[i] = xxhash.xxh64_intdigest(self.data[at[i] : at[i] + left[i]].tobytes())
        more = np.flatnonzero((left > 8) & (left <= _LONG_WORD))
        at, left = at[more], left[more]
        while len(more):
            at, left = at + 8, left - 8
            h[more] = mixed(h[more] + (eight[at] & _LOW_BYTES[np.minimum(left, 8)]) * np.uint64(0x9E3779B97F4A7C15))
            longer = left > 8
            more, at, left = more[longer], at[longer], left[longer]
        return h

    def row(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def word_chars(self) -> np.ndarray:
        """Code points in the words of each row."""
        return sums(~_BLANK[self.data] & ((self.data & 0xC0) != 0x80), self.offsets)

    def count_of(self, characters: bytes) -> np.ndarray:
        """How often any of these ASCII characters stands in each row."""
        wanted = np.zeros(256, dtype=bool)
        wanted[list(characters)] = True
        return sums(wanted[self.data], self.offsets)

    def repeated_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their row."""
        out = np.zeros(len(self.offsets) - 1, dtype=np.int64)
        for i in range(len(out)):
            lines = [line for line in self.row(i).split(b"\n") if line.strip()]
            out[i] = len(lines) - len(set(lines))
        return out

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each run of ``size`` words within a row, and the index of its first word."""
        words = self.word_hashes
        if len(words) < size:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        n = len(words) - size + 1
        h = words[:n]
        for k in range(1, size):
            h = h * np.uint64(0x9FB21C651E98DF25) + words[k : n + k]
        row = np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))
        at = np.flatnonzero(row[:n] == row[size - 1 :])
        return mixed(h[at]), at

    def repeated_words(self, size: int = 3) -> np.ndarray:
        """Words of each row in runs of ``size`` words that its text holds twice or more."""
        h, at = self.windows(size)
        row = np.searchsorted(self.rows, at, side="right").astype(np.uint64)
        h = h ^ mixed(row)
        ordered = np.sort(h)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        covered = np.zeros(len(self.starts), dtype=bool)
        if len(twice):
            found = at[twice[np.minimum(np.searchsorted(twice, h), len(twice) - 1)] == h]
            for k in range(size):
                covered[found + k] = True
        return sums(covered, self.rows)
