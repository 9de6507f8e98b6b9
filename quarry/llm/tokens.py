"""Words and their hashes straight from Arrow's string buffers.

A word is a run of bytes other than space and tab to carriage return, with A-Z lower-cased. Texts
are handled in slices of about a megabyte, so working memory stays small whatever a batch holds;
one longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


class Slice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column: their bytes, one after the other."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range of each word; ``bounds[i]:bounds[i + 1]`` are the words of row i of the slice."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of whole texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Slice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def words(part: Slice) -> Words:
    """The words of every text in a slice."""
    space = SPACE[part.data]
    n = len(space)
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = part.offsets[(part.offsets > 0) & (part.offsets < n)]
    before[inner], after[inner - 1] = True, True
    starts = np.flatnonzero(before & ~space)
    return Words(starts, np.flatnonzero(after & ~space) + 1, np.searchsorted(starts, part.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * SLICE_BYTES:
            _powers[kind] = have
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, independent of where the range lies."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power("up", _BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, n + 1)[starts])


def word_hashes(part: Slice, found: Words) -> np.ndarray:
    """The hash of each word, equal for words that differ only in the case of A-Z."""
    return span_hashes(LOWER[part.data], found.starts, found.ends)


def hash_words(text: str) -> np.ndarray:
    """The word hashes of one text."""
    return np.concatenate([np.zeros(0, np.uint64), *(word_hashes(s, words(s)) for s in slices(pa.array([text])))])


class Counts:
    """Adds up how often each 64-bit key occurs, in sorted arrays of up to ``limit`` keys."""

    def __init__(self, limit: int = 1 << 21):
        self.limit, self.parts, self.size = limit, [], 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > 2 * self.limit:
            self.parts = [self.merged()]
            self.size = len(self.parts[0][0])

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate([p[i] for p in self.parts]) for i in range(2))
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        return keys[first], np.add.reduceat(n, first) if len(first) else n

    def full(self) -> bool:
        return self.size > self.limit

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The counts so far; counting starts anew."""
        out = self.merged() if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.parts, self.size = [], 0
        return out


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy byte ranges one behind the other: the bytes, and the offsets at which each range begins."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)], offsets


def joined(part: Slice, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words of a slice in lower case, each followed by one space, and where each begins.

    Words ``i`` to ``j - 1``, joined by single spaces, are the bytes ``offsets[i]`` to ``offsets[j] - 1``.
    """
    if not len(found.starts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    # The byte behind a word is copied along and then made a space; the last word of a slice may have none.
    data, offsets = gather(np.append(LOWER[part.data], np.uint8(0x20)), found.starts, found.ends + 1)
    data[offsets[1:] - 1] = 0x20
    return data, offsets
