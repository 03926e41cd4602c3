"""Packed token-id rows with segment bounds, filled best-fit-decreasing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.token_ids import cut_pieces, tokenize, tokenizer_json, write_word_blocks


class RoomTree:
    """Open bins by free room, with the smallest sufficient room found by a segment tree."""

    def __init__(self, capacity: int):
        self.base = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.base)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        i = room + self.base
        while i:
            self.count[i] += change
            i >>= 1

    def put(self, number: int, room: int) -> None:
        self.bins[room].append(number)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (bin, room) of a bin with the least room of at least ``need``."""
        i = need + self.base
        while not self.count[i]:
            while i & 1:  # no sibling to the right
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.base:
            i = 2 * i if self.count[2 * i] else 2 * i + 1
        room = i - self.base
        self._add(room, -1)
        return self.bins[room].pop(), room


def best_fit_decreasing(length: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: longest first, each into the fullest bin that has room."""
    tree, bins = RoomTree(capacity), 0
    where, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
    for i in np.argsort(-length, kind="stable").tolist():
        need = int(length[i])
        found = tree.take(need)
        if found is None:
            found = (bins, capacity)
            bins += 1
        where[i], offset[i] = found[0], capacity - found[1]
        if found[1] > need:
            tree.put(found[0], found[1] - need)
    return where, offset


def token_matrix(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, pad_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as rows of ``capacity`` token ids.

    Each document is its ids and then ``end_id`` (a null or empty text is ``end_id``
    alone); only longer documents are cut, and no token is lost. Documents of one block
    are packed together, so at most the last rows of each block have free room.
    Columns: block, row; ids (little-endian unsigned 32-bit, padded with ``pad_id``);
    segment_ends, the cumulative segment lengths from 0; and per segment its doc_id and
    first_position, the document position that the row's position count is reset to.
    """
    def finish(block, ids, tokens, bounds):
        text, _, start, length = cut_pieces(bounds, capacity)
        row, offset = best_fit_decreasing(length, capacity)
        order = np.lexsort((offset, row))
        text, start, length, row, offset = (x[order] for x in (text, start, length, row, offset))
        n = int(row.max(initial=-1)) + 1
        matrix = np.full((n, capacity), pad_id, "<u4")
        flat = matrix.reshape(-1)
        for to, a, k in zip((row * capacity + offset).tolist(), (bounds[text] + start).tolist(), length.tolist()):
            flat[to:to + k] = tokens[a:a + k]
        cuts = np.searchsorted(row, np.arange(n + 1))
        per_row = lambda x: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x))
        ends = np.insert(offset + length, cuts[:-1], 0).astype(np.int32)
        return pa.table({
            "block": pa.array(np.full(n, block)), "row": pa.array(np.arange(n), pa.int32()),
            "ids": pa.array([r.tobytes() for r in matrix], pa.binary()),
            "segment_ends": pa.ListArray.from_arrays(pa.array(cuts + np.arange(n + 1), pa.int32()), pa.array(ends)),
            "doc_id": per_row(ids[text]), "first_position": per_row(start)})

    return tokenize(write_word_blocks(docs, definition, id_col, text_col), definition, end_id, finish,
                    "block long, row int, ids binary, segment_ends array<int>, doc_id array<long>, first_position array<long>")


def packed_token_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids with segment bounds."""
    return token_matrix(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json())
