"""Product-quantised vectors: short codes and their codebooks, learnt with pruned exact distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import save

#: Fixed points per part position, to which the distances of all parts are measured once.
PIVOTS = 6
#: Scaled components stay below this size, so that sums of squares fit into 64 bits.
LARGEST = 1 << 27
#: More than the relative error of a distance kept in single precision.
_SLACK = 2.0 ** -22


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` of the points, each the farthest from those taken before."""
    taken = [0]
    away = ((points - points[0]) ** 2).sum(1)
    while len(taken) < count and away.max() > 0:
        taken.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[taken[-1]]) ** 2).sum(1))
    return points[taken]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - pivots[None]) ** 2).sum(2)).astype(np.float32)


def nearest_entries(points: np.ndarray, away: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(index, squared distance) of each point's nearest entry, ties to the lower index, and the distances computed.

    ``away`` holds the points' distances to the pivots. By the triangle inequality an entry
    is at least as far from a point as their distances to any pivot differ. Entries are
    tried in the order of that bound, until it exceeds the nearest one found.
    """
    apart = distances(entries, pivots).astype(float)
    bound = np.zeros((len(points), len(entries)))
    for j in range(len(pivots)):
        own = away[:, j:j + 1].astype(float)
        np.maximum(bound, np.abs(own - apart[None, :, j]) - _SLACK * (own + apart[None, :, j]), out=bound)
    bound *= bound
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    where = np.full(len(points), len(entries))
    left, computed = np.arange(len(points)), 0
    for k in range(len(entries)):
        entry = order[left, k]
        open_ = bound[left, entry] <= best[left]
        left, entry = left[open_], entry[open_]
        if not len(left):
            break
        computed += len(left)
        found = ((points[left] - entries[entry]) ** 2).sum(1)
        better = (found < best[left]) | ((found == best[left]) & (entry < where[left]))
        best[left[better]], where[left[better]] = found[better], entry[better]
    return where, best, computed


def _scaled(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, v) with whole-number components; unusable vectors are left out."""
    x = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].alias("label"),
                       vectors[vector_col].cast("array<double>").alias("v"))
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST / scale))
    return (x.where(F.col("id").isNotNull() & (F.size("v") > 0) & sound)
            .withColumn("v", F.transform("v", lambda c: F.floor(c * scale).cast("int"))))


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes (id, label, code, error) of all vectors, and the codebook of each part position.

    Components become floor(scale * x) and vectors are cut into equal consecutive parts
    (the first ones get one more component if they can't be equal). Codebooks start as the
    parts of the vectors with the smallest ids and are improved in rounds: each part goes to
    its nearest entry, then each entry becomes the floored mean of its parts, or stays if it
    has none. ``code`` lists the final indexes, one byte each (so there are 256 entries at
    most); ``error`` sums the squared distances. All arithmetic is exact.

    Vectors that are null, empty, of another length than the one with the smallest id, or
    that hold null, non-finite or huge components (scaled, 2^27 or more) take no part. Rows
    that repeat an id each count and each get a code; at the start they are ordered by
    components. With no vectors there are no codes and no codebooks.
    """
    clean = _scaled(vectors, id_col, vector_col, label_col, scale)
    first = [r.v for r in clean.select("id", "v").orderBy("id", "v").limit(1).collect()]
    size = len(first[0]) if first else 0
    clean = clean.where(F.size("v") == size)
    start = np.array([r.v for r in clean.select("id", "v").orderBy("id", "v").limit(entries).collect()], np.int64)
    label = clean.schema["label"].dataType.simpleString()
    if not size:
        return clean.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    cuts = np.cumsum([0] + [len(x) for x in np.array_split(np.arange(size), parts)])
    spans = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    books = [start[:, s] for s in spans]
    pivots = [spread_out(b, PIVOTS) for b in books]

    def matrix(batch, name, dtype):
        flat = batch.column(name).flatten()
        return np.asarray(flat, dtype).reshape(batch.num_rows, -1)

    def measure(batches):
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch, "v", np.int64)
                away = np.concatenate([distances(v[:, s], p) for s, p in zip(spans, pivots)], 1)
                rows = pa.array(range(0, away.size + 1, away.shape[1]), pa.int32())
                yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "v": batch.column("v"),
                                       "away": pa.ListArray.from_arrays(rows, pa.array(away.reshape(-1)))})

    measured = save(clean.mapInArrow(measure, f"id long, label {label}, v array<int>, away array<float>"), "vectors")
    columns = np.cumsum([0] + [len(p) for p in pivots])

    def assign(batch, books):
        """Per part position: the parts, their entries and the squared distances."""
        v, away = matrix(batch, "v", np.int64), matrix(batch, "away", np.float32)
        for k, s in enumerate(spans):
            where, best, _ = nearest_entries(v[:, s], away[:, columns[k]:columns[k + 1]], books[k], pivots[k])
            yield v[:, s], where, best

    def totals(books):
        def add(batches):
            sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
            for batch in batches:
                if batch.num_rows:
                    for total, (part, where, _) in zip(sums, assign(batch, books)):
                        np.add.at(total, where, np.column_stack([part, np.ones(len(part), np.int64)]))
            flat = np.concatenate([x.reshape(-1) for x in sums])
            yield pa.record_batch({"place": pa.array(np.arange(len(flat))), "total": pa.array(flat)})
        return add

    for _ in range(rounds):
        # as many sums as the codebooks have numbers reach the driver
        sums = (measured.select("v", "away").mapInArrow(totals(books), "place long, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).collect())
        flat = np.zeros(len(sums), np.int64)
        for r in sums:
            flat[r.place] = r.total
        renewed, at = [], 0
        for book in books:
            total = flat[at:at + book.size + len(book)].reshape(len(book), -1)
            at += total.size
            count = total[:, -1:]
            renewed.append(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), book))
        books = renewed

    def encode(batches):
        for batch in batches:
            if batch.num_rows:
                found = list(assign(batch, books))
                code = np.column_stack([where for _, where, _ in found]).astype(np.uint8)
                yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"),
                                       "code": pa.array([c.tobytes() for c in code], pa.binary()),
                                       "error": pa.array(sum(best for _, _, best in found))})

    return measured.mapInArrow(encode, f"id long, label {label}, code binary, error long"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, that of all embeddings with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = save(codes, "codes")
    # a common label has many rows here but only one in the totals
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.reshape(-1).tolist()).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("same")), "left").select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
