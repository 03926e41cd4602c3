"""Array operations on many texts at once: words, hashes, windows and ranks.

Texts arrive from Arrow as one byte buffer with offsets; every function here
works on that buffer as a whole, so its cost is a few passes per byte.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, small enough for the work arrays to stay in cache.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_powers: dict[str, np.ndarray] = {}

#: ASCII white space: tab, newline, vertical tab, form feed, carriage return, space.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def free_memory() -> None:
    """Hand the memory of arrays that are gone back to the system.

    Spark's Python workers live on between tasks. Left alone, each would hold on to the most
    it ever used, beside the memory of the executor's JVM.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def arrow_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding about ``limit`` bytes each; a longer text is alone."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = min(n, max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1))
        yield start, end
        start = end


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES):
    """(first column as int64, bytes, offsets) for slices of (id, text) batches."""
    for batch in batches:
        ids = np.asarray(batch.column(0), np.int64)
        data, offsets = arrow_text(batch.column(1))
        for a, b in slices(data, offsets, limit):
            yield ids[a:b], data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        n = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            x = np.full(n, base)
            x[0] = 1
            _powers[name] = np.multiply.accumulate(x)
    return _powers["up"], _powers["down"]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of values[start:end]: equal spans hash alike wherever they stand."""
    up, down = _power(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the white-space separated words, and each text's first word.

    With ``kinds``, a number for every byte value, words are also cut where kinds 1 and 2 meet.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    joined = np.zeros(len(data) + 1, bool)  # byte i continues the word of byte i - 1
    joined[1:-1] = solid[1:] & solid[:-1]
    if kinds is not None:
        kind = kinds[data]
        joined[1:-1] &= (kind[1:] | kind[:-1]) != 3
    joined[offsets] = False
    starts = np.flatnonzero(solid & ~joined[:-1])
    ends = np.flatnonzero(solid & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def distinct_words(data: np.ndarray, offsets: np.ndarray,
                   kinds: np.ndarray | None = None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words, as cut by ``word_bounds``, as an Arrow dictionary array, and each text's first word."""
    starts, ends, bounds = word_bounds(data, offsets, kinds)
    at = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = data[~_SPACE[data]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(letters)])
    return words.dictionary_encode(), bounds


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def load_words(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from every position as one integer."""
    if len(data) < 8:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    return np.ndarray((len(data) - 7,), f"{order}u8", data, strides=(1,)).astype(np.uint64)


def sliding_min(x: np.ndarray, count: int) -> np.ndarray:
    """Minimum of every ``count`` neighbours."""
    if len(x) < count:
        return x[:0]
    span = 1
    while 2 * span <= count:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = count - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers each, joined."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, counts)


def dense_rank(keys: np.ndarray) -> np.ndarray:
    """Rank of each key among the distinct keys, from 0."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), np.int64)
    new[1:] = ordered[1:] != ordered[:-1]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def group_bounds(*ordered: np.ndarray) -> np.ndarray:
    """Where a new group of equal neighbours starts, with the length at the end."""
    n = len(ordered[0])
    if not n:
        return np.zeros(1, np.int64)
    new = np.zeros(n + 1, bool)
    new[[0, n]] = True
    for x in ordered:
        new[1:-1] |= x[1:] != x[:-1]
    return np.flatnonzero(new)
