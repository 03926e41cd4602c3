"""Finding, for every window of every text, the first document that holds it.

A window is a fixed number of consecutive tokens (words or bytes). Each window
has a minimiser, the smallest hash of the short token runs inside it. A run of
consecutive windows with one minimiser is a piece (a super-k-mer): it travels as
one packed string to the shard of its minimiser, so equal windows always meet
there. Frequent token runs count as large, so that a phrase found in many
documents rarely becomes the minimiser of windows that also hold rarer text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.llm.blocks import exchange, expand, frequency_classes, read_block, squeeze
from cohortlens.llm.textops import (group_bounds, load_words, mix, ranges, slices, sliding_min,
                                    span_hashes, word_bounds)

#: Bytes of pieces that a shard compares at once; a minimiser is never divided.
CHUNK_BYTES = 1 << 20
#: Compression level of the pieces, which are most of what is shuffled.
PIECE_LEVEL = 6


class Tokens(NamedTuple):
    """A slice of texts as tokens: hashes, runs of them, text bounds, byte positions."""
    values: np.ndarray
    mers: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None
    ends: np.ndarray | None


class Pieces(NamedTuple):
    """The pieces of a block and their groups of equal pieces, ordered by shard."""
    doc: np.ndarray      # per piece: index of its text in the block
    start: np.ndarray    # per piece: first token, counted over the block
    group: np.ndarray    # per piece: its group
    key: np.ndarray      # per group: minimiser
    windows: np.ndarray  # per group: number of windows
    low: np.ndarray      # per group: first byte of one of its pieces
    high: np.ndarray     # per group: end byte of that piece
    first: np.ndarray    # per group: smallest document id in this block
    shards: np.ndarray   # first group of each shard


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Single bytes; runs of 14."""
    eight = load_words(data)
    mers = mix(eight[:-6] * np.uint64(0x9E3779B97F4A7C15) + eight[6:]) if len(eight) > 6 else eight[:0]
    return Tokens(data, mers, offsets, None, None)


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """White-space separated words; runs of 3."""
    starts, ends, bounds = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    mers = mix(words[:-2] * np.uint64(3) + mix(words[1:-1] * np.uint64(5) + words[2:])) if len(words) > 2 else words[:0]
    return Tokens(words, mers, bounds, starts, ends)


def _slice_pieces(t: Tokens, window: int, classes: np.ndarray):
    mers = (classes[(t.mers >> np.uint64(46)).astype(np.int64)] << np.uint64(58)) | (t.mers >> np.uint64(6))
    keys = sliding_min(mers, window - (len(t.values) - len(t.mers)))
    inside = np.ones(len(keys), bool)
    low = np.maximum(t.bounds[:-1], t.bounds[1:] - window + 1)
    over = ranges(low, t.bounds[1:] - low)
    inside[over[over < len(keys)]] = False
    same = (keys[1:] == keys[:-1]) & inside[1:] & inside[:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~same
    last[:-1] &= ~same
    start = np.flatnonzero(first)
    count = np.flatnonzero(last) - start + 1
    # text that repeats itself can keep one minimiser for long; pieces stay short
    parts = -(-count // window)
    done = ranges(np.zeros(len(start), np.int64), parts) * window
    start, count = np.repeat(start, parts) + done, np.minimum(window, np.repeat(count, parts) - done)
    return keys[start], start, count


def find_pieces(row: dict, tokens: Callable, window: int, classes: np.ndarray, shards: int):
    """(ids, bytes, offsets, first token of each text, pieces) of a block."""
    ids, data, offsets = read_block(row["ids"], row["sizes"], row["text"])
    parts, firsts, done = [], [np.zeros(1, np.int64)], 0
    for a, b in slices(data, offsets):
        t = tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        firsts.append(t.bounds[1:] + done)
        if len(t.values) >= window:
            key, start, count = _slice_pieces(t, window, classes)
            stop = start + count + window - 1
            parts.append((key, a + np.searchsorted(t.bounds, start, "right") - 1, start + done, count,
                          span_hashes(t.values, start, stop),
                          (start if t.starts is None else t.starts[start]) + offsets[a],
                          (stop if t.ends is None else t.ends[stop - 1]) + offsets[a]))
        done += len(t.values)
    kinds = (np.uint64, *[np.int64] * 3, np.uint64, *[np.int64] * 2)
    key, doc, start, count, content, low, high = (
        [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, k) for k in kinds])
    order = np.lexsort((content, mix(key) % np.uint64(shards)))
    heads = group_bounds(content[order], key[order], count[order])
    one = order[heads[:-1]]
    least = np.minimum.reduceat(ids[doc[order]], heads[:-1]) if len(one) else np.zeros(0, np.int64)
    shard = (mix(key[one]) % np.uint64(shards)).astype(np.int64)
    # in the order of the texts, ids and passages compress better
    by = np.lexsort((one, shard))
    place, group = np.empty(len(one), np.int64), np.empty(len(key), np.int64)
    place[by] = np.arange(len(one))
    group[order] = np.repeat(place, np.diff(heads))
    one, least, shard = one[by], least[by], shard[by]
    return ids, data, offsets, np.concatenate(firsts), Pieces(
        doc, start, group, key[one], count[one], low[one], high[one], least,
        np.searchsorted(shard, np.arange(shards + 1)))


def _requests(data: np.ndarray, p: Pieces) -> Iterator[tuple]:
    for shard in np.flatnonzero(np.diff(p.shards)):
        s = slice(p.shards[shard], p.shards[shard + 1])
        size = p.high[s] - p.low[s]
        # half a key tells the minimisers of a shard apart; two that agree are only compared in vain
        yield (int(shard), squeeze(p.key[s].astype(np.uint32)), squeeze(p.windows[s].astype(np.int32)), squeeze(p.first[s]),
               squeeze(size.astype(np.int32)), squeeze(data[ranges(p.low[s], size)], PIECE_LEVEL))


def _answers(table, first_holders: Callable) -> Iterator[tuple]:
    """For pieces whose minimiser other pieces share: runs of windows that an earlier document holds."""
    rows = {c: table.column(c).to_pylist() for c in table.column_names}
    keys = [expand(x, "u4") for x in rows["key"]]
    at = np.concatenate([[0], np.cumsum([len(x) for x in keys])])
    key = np.concatenate(keys)
    windows, first, size = (np.concatenate([expand(x, kind) for x in rows[c]]).astype(np.int64)
                            for c, kind in (("windows", "i4"), ("first", "i8"), ("size", "i4")))
    order = np.argsort(key, kind="stable")
    heads = group_bounds(key[order])
    order = order[np.repeat(np.diff(heads) > 1, np.diff(heads))]
    if not len(order):
        return
    # the bytes of the shared pieces only
    shared = np.zeros(len(key), bool)
    shared[order] = True
    kept = []
    for i, packed in enumerate(rows["text"]):
        s = slice(at[i], at[i + 1])
        low = np.cumsum(size[s]) - size[s]
        kept.append(expand(packed)[ranges(low[shared[s]], size[s][shared[s]])])
    text, low = np.concatenate(kept), np.cumsum(size * shared) - size * shared
    found = []
    heads = group_bounds(key[order])
    weight = np.concatenate([[0], np.cumsum(size[order])])[heads]
    a = 0
    while a < len(heads) - 1:
        b = max(a + 1, int(np.searchsorted(weight, weight[a] + CHUNK_BYTES, "right")) - 1)
        s = order[heads[a]:heads[b]]
        holder = first_holders(text[ranges(low[s], size[s])], np.concatenate([[0], np.cumsum(size[s])]),
                               key[s], windows[s], first[s])
        owner, own = np.repeat(s, windows[s]), np.repeat(first[s], windows[s])
        runs = group_bounds(owner, holder)
        i, j = runs[:-1], runs[1:]
        earlier = holder[i] < own[i]
        i, j = i[earlier], j[earlier]
        begin = np.repeat(np.cumsum(windows[s]) - windows[s], windows[s])[i]
        found.append((owner[i], i - begin, j - begin))
        a = b
    piece, begin, end = (np.concatenate(x) for x in zip(*found))
    by = np.argsort(piece, kind="stable")
    cuts = np.searchsorted(piece[by], at)
    for i in range(len(keys)):
        s = by[cuts[i]:cuts[i + 1]]
        if len(s):
            yield (rows["block"][i], rows["shard"][i], squeeze(piece[s] - at[i]),
                   squeeze(begin[s].astype(np.int32)), squeeze(end[s].astype(np.int32)))


def _covered(ids: np.ndarray, n_tokens: int, window: int, p: Pieces, answers) -> np.ndarray:
    """Which tokens lie in a window that an earlier document holds."""
    change = np.zeros(n_tokens + 1, np.int32)

    def mark(first, last):
        """From one window to another, both included."""
        np.add.at(change, first, 1)
        np.add.at(change, last + window, -1)

    # an equal piece of an earlier document in this block holds every window
    known = p.first[p.group] < ids[p.doc]
    mark(p.start[known], p.start[known] + p.windows[p.group[known]] - 1)
    todo = np.flatnonzero(~known)
    todo = todo[np.argsort(p.group[todo], kind="stable")]
    group = p.group[todo]
    for shard, piece, begin, end in zip(*(answers.column(c).to_pylist() for c in ("shard", "piece", "begin", "end"))):
        told = expand(piece, "i8") + p.shards[shard]
        low = np.searchsorted(group, told)
        count = np.searchsorted(group, told, "right") - low
        start = p.start[todo[ranges(low, count)]]
        mark(start + np.repeat(expand(begin, "i4"), count), start + np.repeat(expand(end, "i4"), count) - 1)
    return np.cumsum(change, out=change)[:-1] > 0


def repeated_tokens(blocks: DataFrame, tokens: Callable, window: int, first_holders: Callable,
                    finish: Callable, result: str) -> DataFrame:
    """Mark every token inside a window that also starts in a document with a smaller id.

    ``first_holders(bytes, offsets, key, windows, first)`` gets whole groups of pieces
    that share a minimiser and returns the first document of each of their windows.
    ``finish(ids, bytes, offsets, bounds, covered)`` turns a block into result columns.
    """
    def hashes(row):
        _, data, offsets = read_block(row["ids"], row["sizes"], row["text"])
        for a, b in slices(data, offsets):
            yield tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]).mers

    classes = frequency_classes(blocks, hashes)

    def ask(row, shards):
        _, data, _, _, pieces = find_pieces(row, tokens, window, classes, shards)
        return _requests(data, pieces)

    def answer(table):
        return _answers(table, first_holders)

    def end(row, answers, shards):
        ids, data, offsets, bounds, pieces = find_pieces(row, tokens, window, classes, shards)
        return finish(ids, data, offsets, bounds, _covered(ids, int(bounds[-1]), window, pieces, answers))

    return exchange(blocks, ask, answer, end, "key windows first size text", "piece begin end", result)
