"""Document fingerprints from improbable byte windows, kept in chained Bloom filters."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.blocks import id_and_text, summed_counts
from cohortlens.llm.textops import arrow_text, group_bounds, ranges, slices, sliding_min, span_hashes

#: Bytes in a window, the neighbouring windows among which the most improbable one is chosen,
#: and the sizes of texts this serves. Short texts need small windows to have several features.
#: The sizes overlap, so that a text has features in common with a slightly longer one.
SCALES = [(5, 2, 0, 64), (8, 8, 32, 512), (32, 64, 0, None)]
FILTER_BITS = 2048
#: Features in a filter before the next one is started, and bits set for each.
FILTER_FEATURES = 128
FEATURE_BITS = 5


def byte_pair_information(docs: DataFrame) -> np.ndarray:
    """Information in 1/16 bit of each byte after each other byte, counted over all texts of (id, text)."""
    def pairs(batch):
        data, offsets = arrow_text(batch.column(1))
        for a, b in slices(data, offsets):
            part = data[offsets[a]:offsets[b]].astype(np.int64)
            yield (part[:-1] << 8) | part[1:]

    counts = summed_counts(docs, pairs, 1 << 16).reshape(256, 256) + 0.01
    return np.minimum(-16 * np.log2(counts / counts.sum(1, keepdims=True)), 255).astype(np.int64).reshape(-1)


def _windows(data: np.ndarray, offsets: np.ndarray, information: np.ndarray, window: int,
             neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the most improbable windows of each text that holds enough of them."""
    if len(data) < window + neighbours - 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    wide = data.astype(np.int64)
    told = np.concatenate([[0], np.cumsum(information[(wide[:-1] << 8) | wide[1:]])])
    rarity = told[window - 1:] - told[:len(told) - window + 1]  # of the pairs within a window
    # rarest first, then by content, so that the choice does not depend on the place
    start = np.arange(len(rarity))
    hashes = span_hashes(data, start, start + window)
    order = ((np.uint64(1 << 14) - rarity.astype(np.uint64)) << np.uint64(48)) | (hashes >> np.uint64(16))
    best = sliding_min(order, neighbours)
    heads = group_bounds(best)
    begin = heads[:-1]
    place = np.searchsorted(offsets, begin, "right") - 1
    # a run of equal choices may start in the text before; look at its part inside each text
    last = np.searchsorted(offsets, heads[1:] - 1, "right") - 1
    count = last - place + 1
    owner = ranges(place, count)
    low = np.maximum(np.repeat(begin, count), offsets[owner])
    high = np.minimum(np.repeat(heads[1:] - 1, count), offsets[owner + 1] - window - neighbours + 1)
    inside = low <= high
    return owner[inside], np.repeat(best[begin], count)[inside]


def _features(data: np.ndarray, offsets: np.ndarray, information: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each selected window, in text order; a text of a few bytes is one window."""
    size = np.diff(offsets)
    tiny = np.flatnonzero((size > 0) & (size < sum(SCALES[0][:2]) - 1))
    text, found = [tiny], [span_hashes(data, offsets[tiny], offsets[tiny + 1])]
    for window, neighbours, least, below in SCALES:
        if below is None:
            owner, best = _windows(data, offsets, information, window, neighbours)
        else:
            some = np.flatnonzero((size >= least) & (size < below))
            part = data[ranges(offsets[some], size[some])]
            owner, best = _windows(part, np.concatenate([[0], np.cumsum(size[some])]), information, window, neighbours)
            owner = some[owner]
        text.append(owner)
        found.append(best)
    text, found = np.concatenate(text), np.concatenate(found)
    by = np.argsort(text, kind="stable")
    return text[by], found[by]


def digests(data: np.ndarray, offsets: np.ndarray, information: np.ndarray) -> list[np.ndarray]:
    """The chained filters of each text, one row of 64-bit words per filter; none for an empty text."""
    text, found = _features(data, offsets, information)
    count = np.bincount(text, minlength=len(offsets) - 1)
    filters = -(-count // FILTER_FEATURES)
    first = np.concatenate([[0], np.cumsum(filters)])
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (first[text] + nth // FILTER_FEATURES) * FILTER_BITS
    bits = np.zeros(int(first[-1]) * FILTER_BITS, bool)
    for k in range(FEATURE_BITS):
        bits[at + ((found >> np.uint64(9 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    words = np.packbits(bits).view(np.uint64).reshape(-1, FILTER_BITS // 64)
    return [words[a:b] for a, b in zip(first, first[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: the shared bits of each filter's best match, beyond those expected by chance."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    n_b = np.bitwise_count(b).sum(1, dtype=np.int64)
    total, weight = 0.0, 0
    for row in a:
        n = int(np.bitwise_count(row).sum())
        shared = np.bitwise_count(b & row).sum(1, dtype=np.int64)
        chance = n * n_b / FILTER_BITS
        total += n * float(np.clip((shared - chance) / np.maximum(np.minimum(n, n_b) - chance, 1e-9), 0, 1).max())
        weight += n
    return total / weight


def _compare(texts: list[str], information: np.ndarray) -> dict[str, pa.Array]:
    """Result columns of every text but the last, each with the one after it."""
    edited = []
    for text, after in zip(texts, texts[1:]):
        k = len(text) // 4
        edited.append(text[:len(text) - k] + after[:k])
    data, offsets = arrow_text(pa.array(texts + edited, pa.large_string()))
    prints = []
    for a, b in slices(data, offsets):
        prints += digests(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], information)
    n = len(edited)
    own, changed = prints[:n + 1], prints[n + 1:]
    shown = lambda xs: pa.array([base64.b64encode(x.tobytes()).decode() for x in xs], pa.string())
    return {"n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": shown(own[:n]), "edited_fingerprint": shown(changed),
            "near_edited": pa.array([likeness(x, y) for x, y in zip(own, changed)], pa.float64()),
            "near_next": pa.array([likeness(x, y) for x, y in zip(own, own[1:])], pa.float64())}


def fingerprint_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next document.

    In the edited copy the last quarter of the characters gives way to the start of the
    next document by id (after the last one: the first). Returns (id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next). Null texts are
    empty; an empty text has an empty fingerprint, which is like other empty ones only.
    Rows without an id are left out; rows that repeat an id are ordered by their text.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    information = byte_pair_information(docs)
    result = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def rows(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"id": pa.array(ids, pa.int64())} | _compare(texts, information))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(i)
                texts.append(text)
                size += len(text)
                if size > 2 << 20 and len(ids) > 1:
                    yield rows(ids[:-1], texts)
                    ids, texts, size = ids[-1:], texts[-1:], len(text)
        if len(ids) > 1:
            yield rows(ids[:-1], texts)

    def across(batches):
        for batch in batches:
            for i, tail, after in zip(*(c.to_pylist() for c in batch.columns)):
                yield rows([i], [tail, after])

    parts, placed = in_ranges(docs)
    inner = (placed.repartitionById(parts, "part").select("id", "text").sortWithinPartitions("id", "text")
             .mapInArrow(within, result))
    return inner.unionByName(_range_ends(docs, placed).mapInArrow(across, result))


def in_ranges(docs: DataFrame) -> tuple[int, DataFrame]:
    """The number of ranges of ids with about as many rows each, and the rows with their range as ``part``.

    Only one id per range reaches the driver.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("id", [k / parts for k in range(1, parts)] or [1.0], 20 * parts)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy()).astype(np.int32))

    return parts, docs.withColumn("part", part("id"))


def _range_ends(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """(id, tail, next): the last document of each range, its text and that of the first one of the next range."""
    ends = placed.groupBy("part").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    after = F.coalesce(F.lead("first").over(Window.orderBy("part")), F.min("first").over(Window.partitionBy()))
    wanted = ends.select("last", after.alias("after"))  # one row per range
    wanted = wanted.select("last", F.explode(F.array(
        F.struct(F.col("last").alias("id"), F.lit(True).alias("own")),
        F.struct(F.col("after").alias("id"), F.lit(False).alias("own")))).alias("end")).select("last", "end.*")
    return (docs.join(F.broadcast(wanted), "id").groupBy("last")
            .agg(F.max(F.when(F.col("own"), F.col("text"))).alias("tail"), F.min(F.when(~F.col("own"), F.col("text"))).alias("next")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return fingerprint_with_next(docs).withColumnRenamed("id", "doc_id")
