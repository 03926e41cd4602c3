"""Packing of documents into fixed-length training sequences by a configuration linear program."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.blocks import save
from cohortlens.llm.token_ids import cut_pieces, tokenize, tokenizer_json, write_word_blocks
from cohortlens.llm.textops import group_bounds

#: Rounds of the multiplicative-weights solver.
ROUNDS = 1000


def best_pattern(value: np.ndarray, capacity: int) -> np.ndarray:
    """Lengths (with repeats) of total at most ``capacity`` with the largest total value."""
    best = np.zeros(capacity + 1)  # in reverse: best[capacity - c] is the best value for room c
    choice = np.zeros(capacity + 1, np.int64)
    for c in range(1, capacity + 1):
        total = value[1:c + 1] + best[capacity - c + 1:]
        i = int(total.argmax())
        best[capacity - c] = total[i]
        choice[c] = i + 1 if value[i + 1] > 0 else 0
    out, c = [], capacity
    while c > 0:
        if choice[c]:
            out.append(choice[c])
            c -= choice[c]
        else:
            c -= 1
    return np.array(out, np.int64)


def solve_patterns(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> list[tuple[np.ndarray, int]]:
    """Patterns of lengths and how often to use each, covering every item exactly.

    ``counts[l]`` is the number of items of length l. The fractional covering program
    over all patterns is solved by multiplicative weights: each round, the price of a
    length falls with how far it is covered, and dynamic programming finds the pattern
    of the highest price. The uses found are rounded down; what is left is filled
    longest first, each sequence with the longest items that still fit. The work
    depends on ``capacity``, not on the number of items.
    """
    left = counts.astype(np.int64).copy()
    there = left > 0
    demand = np.where(there, left, 1).astype(float)
    covered, uses = np.zeros(len(left)), {}
    for _ in range(rounds if there.any() else 0):
        price = np.where(there, np.exp(-covered / demand) * np.arange(len(left)), 0.0)
        pattern = best_pattern(price, capacity)
        lengths, times = np.unique(pattern, return_counts=True)
        step = float((demand[lengths] / times).min())
        covered[lengths] += step * times
        uses[tuple(pattern.tolist())] = uses.get(tuple(pattern.tolist()), 0.0) + step
    scale = 1 / float((covered / demand).max()) if uses else 1.0  # no length is used up early
    used: list[tuple[np.ndarray, int]] = []

    def take(pattern: np.ndarray, most: float) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        n = int(min(most, (left[lengths] // times).min()))
        if n > 0:
            left[lengths] -= n * times
            used.append((pattern, n))

    for pattern, weight in sorted(uses.items(), key=lambda x: (-sum(x[0]), -x[1])):
        if sum(pattern) == capacity:
            take(np.array(pattern), weight * scale)
    while left.any():
        pattern, room, rest = [], capacity, left.copy()
        while len(fit := np.flatnonzero(rest[:room + 1])):
            length = int(fit[-1])
            n = min(room // length, int(rest[length]))
            pattern += [length] * n
            rest[length] = 0
            room -= n * length
        take(np.array(pattern), np.inf)
    return used


def _slots(used: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    """For runs of items of one length: (length, first rank, first sequence, offset), sorted."""
    out, rank, sequence = [], {}, 0
    for pattern, times in used:
        offset = 0
        for length in pattern.tolist():
            out.append((length, rank.get(length, 0), sequence, offset))
            rank[length] = rank.get(length, 0) + times
            offset += length
        sequence += times
    return tuple(np.array(x, np.int64) for x in zip(*sorted(out))) if out else (np.zeros(0, np.int64),) * 4


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add (sequence_id, offset) to pieces that have (block, nth, length).

    ``nth`` numbers the pieces of one length within a block from 0. Only the counts per
    length, ``capacity`` numbers at most, reach the driver.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r.length] = r["count"]
    length, first, sequence, offset = _slots(solve_patterns(counts, capacity))
    base = length * (int(counts.sum()) + 1) + first
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(per_block, ["length", "block"]).withColumn("rank", F.col("before") + F.col("nth"))
    columns = [c for c in pieces.columns if c not in ("block", "nth")]
    stride = int(counts.sum()) + 1

    def place(batches):
        for batch in batches:
            size, rank = (np.asarray(batch.column(c), np.int64) for c in ("length", "rank"))
            slot = np.searchsorted(base, size * stride + rank, "right") - 1
            yield pa.record_batch({c: batch.column(c) for c in columns} | {
                "sequence_id": pa.array(sequence[slot] + rank - first[slot]), "offset": pa.array(offset[slot])})

    kinds = dict(pieces.dtypes)
    return (ranked.select(*columns, "rank")
            .mapInArrow(place, ", ".join(f"{c} {kinds[c]}" for c in columns) + ", sequence_id long, offset long"))


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document goes when packed into as few sequences of ``capacity`` tokens as found.

    A document is its token ids and then ``end_id``; a null or empty text is ``end_id``
    alone. Only documents longer than ``capacity`` are cut. Returns one row per piece: (id,
    piece, start, length, ids_crc32, sequence_id, offset). Repeated ids are packed each.
    """
    def finish(block, ids, tokens, bounds):
        text, piece, start, length = cut_pieces(bounds, capacity)
        order = np.argsort(length, kind="stable")
        heads = group_bounds(length[order])
        nth = np.empty(len(length), np.int64)
        nth[order] = np.arange(len(length)) - np.repeat(heads[:-1], np.diff(heads))
        low = bounds[text] + start
        raw = memoryview(tokens.astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(low.tolist(), (low + length).tolist())]
        return pa.table({"id": pa.array(ids[text]), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                         "length": pa.array(length), "ids_crc32": pa.array(crc, pa.int64()),
                         "block": pa.array(np.full(len(text), block)), "nth": pa.array(nth)})

    blocks = write_word_blocks(docs, definition, id_col, text_col)
    pieces = tokenize(blocks, definition, end_id, finish,
                      "id long, piece int, start long, length long, ids_crc32 long, block long, nth long")
    return pack_pieces(save(pieces, "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_json()).withColumnRenamed("id", "doc_id")
