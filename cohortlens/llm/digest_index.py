"""Exact removal of repeated texts, by a minimal perfect hash over the digests of texts known so far."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import expand, id_and_text, save, squeeze
from cohortlens.llm.textops import mix

#: Distinct digests in one shard of an index, on average.
SHARD_DIGESTS = 200_000
#: Rows that ask for a digest together, as a power of two.
_BLOCK_BITS = 14


def _hash(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """A slot below ``size`` for each row of four 64-bit words, another one at each level."""
    x = np.full(len(words), (level + 1) * 0x9E3779B97F4A7C15 % (1 << 64), np.uint64)
    for k in range(words.shape[1]):
        x = mix(x ^ words[:, k])
    return (x % np.uint64(size)).astype(np.int64)


def place_digests(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A minimal perfect hash: n distinct digests get the slots 0 to n - 1, with a few bits each to find them by.

    Each level marks the places that just one digest falls on; the others go to the next
    level. A digest's slot is the number of marks before its own.
    """
    levels, left, slot, used = [], np.arange(len(words)), np.empty(len(words), np.int64), 0
    while len(left):
        at = _hash(words[left], len(levels), 2 * len(left))
        marks = np.bincount(at, minlength=2 * len(left)) == 1
        alone = marks[at]
        slot[left[alone]] = used + np.cumsum(marks)[at[alone]] - 1
        used += int(marks.sum())
        levels.append(marks)
        left = left[~alone]
    return levels, slot


def find_slots(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest; some slot or -1 for a digest that was never placed."""
    slot, left, used = np.full(len(words), -1), np.arange(len(words)), 0
    for level, marks in enumerate(levels):
        at = _hash(words[left], level, len(marks))
        hit = marks[at]
        rank = np.cumsum(marks)
        slot[left[hit]] = used + rank[at[hit]] - 1
        used += int(rank[-1])
        left = left[~hit]
    return slot


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, row) of every document, saved: the SHA-256 of its text with A-Z in lower case, and a row number."""
    def digest(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = [hashlib.sha256((t or b"").lower()).digest() for t in texts]  # bytes: only A-Z change
            yield pa.record_batch({"id": batch.column(0), "digest": pa.array(found, pa.binary())})

    found = id_and_text(docs, id_col, text_col).mapInArrow(digest, "id long, digest binary")
    return save(found.withColumn("row", F.monotonically_increasing_id()), "digests")


def index_digests(digests: DataFrame) -> DataFrame:
    """An index of distinct digests, saved: per shard a minimal perfect hash and what its slots hold.

    A slot holds the full digest, where its winner is (id and row; the largest id, then
    row) and how many rows share it. Equal digests are merged before they are shuffled.
    """
    distinct = digests.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("top"), F.count("*").alias("n"))
    shards = max(1, -(-digests.count() // SHARD_DIGESTS))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")

    def build(table: pa.Table) -> pa.Table:
        words = _words(table.column("digest"))
        levels, slot = place_digests(words)
        order = np.argsort(slot)
        numbers = np.column_stack([np.asarray(table.column(c)) for c in ("id", "row", "n")])
        return pa.table({"shard": table.column("shard")[:1], "shards": pa.array([shards], pa.int32()),
                         "sizes": pa.array([squeeze(np.array([len(x) for x in levels], np.int64))], pa.binary()),
                         "marks": pa.array([squeeze(np.packbits(np.concatenate(levels)))], pa.binary()),
                         "digests": pa.array([squeeze(words[order])], pa.binary()),
                         "winners": pa.array([squeeze(numbers[order])], pa.binary())})

    kinds = "shard int, shards int, sizes binary, marks binary, digests binary, winners binary"
    return save(distinct.select(shard.alias("shard"), "digest", "top.id", "top.row", "n").groupBy("shard")
                .applyInArrow(build, kinds), "digest_index")


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Add (keep_id, keep_row, group_size) to each row whose digest the index holds, nulls to the others.

    A block of rows asks for each digest once, so a text that is a third of all rows
    does not bring them all to its shard.
    """
    held = index.agg(F.max("shards")).first()[0] or 1
    block = F.shiftright("row", _BLOCK_BITS)
    asked = (digests.select("digest", block.alias("block")).distinct()
             .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(held)).cast("int")))

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, winners = left.select(["block", "digest"]), np.zeros((0, 3), np.int64)
        if len(left) and len(right):
            r = right.to_pylist()[0]
            sizes = expand(r["sizes"], "i8")
            marks = np.unpackbits(expand(r["marks"]))[:sizes.sum()].astype(bool)
            words = _words(left.column("digest"))
            slot = find_slots(words, np.split(marks, np.cumsum(sizes)[:-1]))
            known = (expand(r["digests"], "u8").reshape(-1, 4)[slot] == words).all(1) & (slot >= 0)
            keys, winners = keys.filter(pa.array(known)), expand(r["winners"], "i8").reshape(-1, 3)[slot[known]]
        else:
            keys = keys.slice(0, 0)
        return pa.table({"block": keys.column("block"), "digest": keys.column("digest")}
                        | {c: pa.array(winners[:, k]) for k, c in enumerate(("keep_id", "keep_row", "group_size"))})

    found = asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(
        find, "block long, digest binary, keep_id long, keep_row long, group_size long")
    return digests.withColumn("block", block).join(found, ["block", "digest"], "left").drop("block")


def mark_repeats(digests: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(id, keep_id, group_size, kept, digest) of every row of ``text_digests``.

    Of rows with equal digests the one with the largest id is kept (of rows that repeat the
    id too, one). With ``known``, an index of earlier texts, a text found there is a repeat:
    it is not kept, and ``keep_id`` and ``group_size`` tell of the earlier texts. All others are
    grouped among themselves.
    """
    columns = ["id", "keep_id", "group_size", "kept", "digest"]
    if known is None:
        return look_up(digests, index_digests(digests)).withColumn("kept", F.col("row") == F.col("keep_row")).select(columns)
    found = save(look_up(digests, known), "repeats")
    new = mark_repeats(found.where("keep_id IS NULL").select("id", "digest", "row"))
    return found.where("keep_id IS NOT NULL").withColumn("kept", F.lit(False)).select(columns).union(new)


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of those with the same text stays, letter case of A-Z aside."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mark_repeats(text_digests(docs)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
