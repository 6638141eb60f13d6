"""Vectorised word handling for Arrow text columns.

A word is a maximal run of characters other than space and U+0009 to U+000D, with A-Z lower-cased.
Words are handled as 64-bit hashes, computed for many documents at once from the column's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_POWERS = [np.cumprod(np.full(64, _BASE, np.uint64), dtype=np.uint64)]


class Words(NamedTuple):
    """Words of consecutive documents: ``ends[i]`` is where document i's words end."""

    hashes: np.ndarray
    ends: np.ndarray
    starts_at: np.ndarray
    lengths: np.ndarray
    data: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.ends[i - 1] if i else 0 : self.ends[i]]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    if len(_POWERS[0]) < n:
        _POWERS[0] = np.cumprod(np.full(max(n, 2 * len(_POWERS[0])), _BASE, np.uint64), dtype=np.uint64)
    return _POWERS[0]


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its len + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), at


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about ``size`` bytes: first row, end row, bytes, offsets from 0."""
    data, at = buffers(column)
    first = 0
    while first < len(at) - 1:
        end = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> Words:
    """Hash every word of the documents laid end to end in ``data``; ``between`` says which bytes part words."""
    data = _LOWER[data]
    solid = ~between[data]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    start[inner] |= solid[inner]
    end[inner - 1] |= solid[inner - 1]
    starts = np.flatnonzero(start)
    lengths = np.flatnonzero(end) - starts + 1
    ends = np.searchsorted(starts, offsets[1:])
    if not len(starts):
        return Words(np.empty(0, np.uint64), ends, starts, lengths, data)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    value = (data[solid] + np.uint64(1)) * _powers(int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(value, first)), ends, starts, lengths, data)


def spell(found: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as an Arrow string array."""
    lengths = found.lengths[which]
    offsets = np.zeros(len(which) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(found.starts_at[which] - offsets[:-1], lengths)
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(found.data[at])).cast(pa.string())


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``size`` words, and where each document's runs end.

    A document with fewer words has its whole sequence as one run; one without words has none.
    """
    n = len(found.hashes)
    first = np.concatenate([[0], found.ends[:-1]]).astype(np.int64)
    counts = found.ends - first
    doc_end = np.repeat(found.ends, counts)
    doc_start = np.repeat(first, counts)
    here = np.arange(n)
    runs = here[(here + size <= doc_end) | (here == doc_start)]
    total = np.zeros(len(runs), np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    for j in range(size):
        inside = runs + j < doc_end[runs]
        total = total * _BASE + np.where(inside, padded[runs + j], np.uint64(j))
    return mix(total), np.cumsum(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))


def sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document in turn."""
    for _, _, data, offsets in chunks(column):
        runs, ends = shingles(words(data, offsets), size)
        start = 0
        for end in ends:
            yield np.unique(runs[start:end])
            start = end
