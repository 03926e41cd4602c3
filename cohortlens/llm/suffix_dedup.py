"""Removal of byte passages found by an enhanced suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.blocks import write_blocks
from cohortlens.llm.superkmers import byte_tokens, repeated_tokens
from cohortlens.llm.textops import group_bounds, load_words, ranges, slices, span_hashes

_MIXED = -2


def sorted_suffixes(data: np.ndarray, start: np.ndarray, left: np.ndarray, least: int) -> np.ndarray:
    """Order of the suffixes of ``left`` bytes from ``start`` whose first ``least`` bytes others share.

    Suffixes with a common prefix of ``least`` bytes or more stand together, ordered by what
    follows, a string's end first; those without such a neighbour are left out.
    """
    head = span_hashes(data, start, start + least)
    order = np.argsort(head)
    heads = group_bounds(head[order])
    order = order[np.repeat(np.diff(heads) > 1, np.diff(heads))]
    start, rest = start[order] + least, left[order] - least
    seven = load_words(np.concatenate([data, np.zeros(16, np.uint8)]), ">") >> np.uint64(8)
    keys = [head[order]]
    for k in range(0, int(rest.max(initial=0)), 7):
        # seven bytes, cut at the string's end, then how many of them are real
        real = np.clip(rest - k, 0, 7)
        cut = (8 * (7 - real)).astype(np.uint64)
        keys.append((((seven[np.minimum(start + k, len(data))] >> cut) << cut) << np.uint64(8)) | real.astype(np.uint64))
    return order[np.lexsort(keys[::-1])]


def common_prefixes(data: np.ndarray, start: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it, 0 for the first."""
    out = np.zeros(len(start), np.int64)
    if len(start) < 2:
        return out
    most = np.minimum(left[1:], left[:-1])
    width = int(most.max())
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)
    for a in range(0, len(most), 1 << 14):
        b = min(len(most), a + (1 << 14))
        differ = rows[start[a:b]] != rows[start[a + 1:b + 1]]
        out[a + 1:b + 1] = np.where(differ.any(1), differ.argmax(1), width)
    out[1:] = np.minimum(out[1:], most)
    return out


def maximal_repeats(common: list[int], before: list[int], holder: list[int], least: int) -> list[tuple[int, int, int, int]]:
    """(length, first, end, smallest holder) of the maximal repeats among sorted suffixes.

    One pass with a stack over the common-prefix lengths yields the nodes of the
    interval tree. A node is a maximal repeat if its occurrences differ in the byte
    before them (``before``; -1 stands for a string's start and differs from all).
    """
    found = []
    stack: list[list[int]] = []  # [length, first suffix, byte before or _MIXED, smallest holder]
    for i in range(1, len(common) + 1):
        length = common[i] if i < len(common) else 0
        first, byte, low = i - 1, before[i - 1], holder[i - 1]
        if byte == -1:
            byte = _MIXED
        while stack and stack[-1][0] >= length:
            top = stack[-1]
            if top[2] != byte:
                top[2] = _MIXED
            if low < top[3]:
                top[3] = low
            if top[0] == length:
                break
            depth, first, byte, low = stack.pop()
            if byte == _MIXED:
                found.append((depth, first, i, low))
        else:
            if length >= least:
                stack.append([length, first, byte, low])
    return found


def _first_holders(window: int):
    def first_holders(data, offsets, key, windows, first):
        size = np.diff(offsets)
        # copies of a piece are one string with several holders
        content = span_hashes(data, offsets[:-1], offsets[1:])
        order = np.lexsort((content, key))
        heads = group_bounds(key[order], content[order], size[order])
        one = order[heads[:-1]]
        least = np.minimum.reduceat(first[order], heads[:-1])
        string = np.empty(len(size), np.int64)
        string[order] = np.repeat(np.arange(len(one)), np.diff(heads))
        count = windows[one]
        at = np.cumsum(count) - count
        out = np.repeat(least, count)
        # a minimiser with one string is a repeat as a whole; the others need the suffix array
        several = np.diff(group_bounds(key[one]))
        inner = np.flatnonzero(np.repeat(several > 1, several))
        if len(inner):
            _match_strings(data[ranges(offsets[one[inner]], size[one[inner]])], size[one[inner]],
                           count[inner], least[inner], at[inner], window, out)
        return out[ranges(at[string], windows)]
    return first_holders


def _match_strings(data, size, count, least, at, window, out) -> None:
    """Lower ``out`` to the first holder of each window, by the maximal repeats of the strings."""
    offsets = np.concatenate([[0], np.cumsum(size)])
    start = ranges(offsets[:-1], count)
    string = np.repeat(np.arange(len(size)), count)
    order = sorted_suffixes(data, start, offsets[string + 1] - start, window)
    if not len(order):
        return
    start, string = start[order], string[order]
    left = offsets[string + 1] - start
    common = common_prefixes(data, start, left)
    before = np.where(start == offsets[string], -1, data[start - 1].astype(np.int64))
    # top intervals whose occurrences all follow the same byte hold no maximal repeat
    heads = np.flatnonzero(np.concatenate([common < window, [True]]))
    low, high = np.minimum.reduceat(before, heads[:-1]), np.maximum.reduceat(before, heads[:-1])
    useful = (np.diff(heads) > 1) & ((low < high) | (low == -1))
    chosen = np.repeat(useful, np.diff(heads))
    start, string, common, before = start[chosen], string[chosen], common[chosen], before[chosen]
    repeats = maximal_repeats(common.tolist(), before.tolist(), least[string].tolist(), window)
    if not repeats:
        return
    length, first, end, holder = np.array(repeats).T
    member = ranges(first, end - first)
    place = at[string[member]] + start[member] - offsets[string[member]]
    span = np.repeat(length - window + 1, end - first)
    np.minimum.at(out, ranges(place, span), np.repeat(np.repeat(holder, end - first), span))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 50) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Texts are UTF-8 bytes; matches never cross documents, overlaps count, and strings
    are judged on the input. Returns (id, n_bytes, n_removed, n_spans, kept binary).
    ``kept`` may start or end inside a character; ``text`` is the same text with such
    characters left whole. Null texts are empty. Rows without an id are left out; rows
    that repeat an id count as one document.
    """
    def cut_out(ids, data, offsets, covered):
        total = np.concatenate([[0], np.cumsum(covered)])
        begins = covered.copy()
        begins[1:] &= ~covered[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = covered[heads]
        spans = np.concatenate([[0], np.cumsum(begins)])
        whole = covered & ~_split_characters(data, covered)
        raw, text = data[~covered].tobytes(), data[~whole].tobytes()
        cut, soft = offsets - total[offsets], offsets - np.concatenate([[0], np.cumsum(whole)])[offsets]
        return pa.table({
            "id": pa.array(ids), "n_bytes": pa.array(np.diff(offsets)),
            "n_removed": pa.array(np.diff(total[offsets])), "n_spans": pa.array(np.diff(spans[offsets])),
            "kept": pa.array([raw[a:b] for a, b in zip(cut, cut[1:])], pa.binary()),
            "text": pa.array([text[a:b] for a, b in zip(soft, soft[1:])], pa.binary()).cast(pa.string())})

    def finish(ids, data, offsets, bounds, covered):
        return pa.concat_tables(
            cut_out(ids[a:b], data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], covered[offsets[a]:offsets[b]])
            for a, b in slices(data, offsets))

    blocks = write_blocks(docs, id_col, text_col)
    return repeated_tokens(blocks, byte_tokens, length, _first_holders(length), finish,
                           "id long, n_bytes long, n_removed long, n_spans long, kept binary, text string")


def _split_characters(data: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Bytes of UTF-8 characters that are covered only in part."""
    if not len(data):
        return covered
    head = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.diff(np.concatenate([head, [len(data)]]))
    inside = np.add.reduceat(covered.astype(np.int64), head)
    return np.repeat((inside > 0) & (inside < size), size)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats of 50 bytes or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_bytes(docs).selectExpr(
        "id AS doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
