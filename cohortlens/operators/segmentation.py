"""Segmenting courses: standardisation, k-means and principal components.

Only bounded things reach the driver: one row of feature moments, the k
cluster centres, a k-row key-to-cluster table and the p x 2 component
matrix. Scaling, assignment and projection run as column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.matrix import CourseMatrix, sized_for_iteration


def _stats(matrix: CourseMatrix) -> dict[str, tuple[float, float]]:
    flat = matrix.flat_features(include_label=True)
    aggs = []
    for i, (_, e) in enumerate(flat):
        aggs += [F.avg(e).alias(f"m{i}"), F.stddev_pop(e).alias(f"s{i}")]
    row = matrix.df.agg(*aggs).first()
    return {n: (row[f"m{i}"], row[f"s{i}"]) for i, (n, _) in enumerate(flat)}


def _scaled(x: Column, mean: float | None, sd: float | None) -> Column:
    if mean is None or sd is None or sd == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(sd)


def standardize(matrix: CourseMatrix) -> CourseMatrix:
    """Every non-key feature, map entries included, to mean 0 and population sd 1.

    A constant feature becomes 0. The label is scaled like any other feature.
    """
    stats = _stats(matrix)
    cols = [F.col(matrix.key)]
    for c in matrix.feature_columns(include_label=True):
        if c in matrix.maps:
            mf = matrix.maps[c]
            if not mf.domain:
                cols.append(F.col(c))
                continue
            entries = []
            for name, v in zip(mf.names(), mf.domain):
                m, s = stats[name]
                entries += [F.lit(v), _scaled(F.try_element_at(F.col(c), F.lit(v)), m, s)]
            cols.append(F.create_map(*entries).alias(c))
        else:
            m, s = stats[c]
            cols.append(_scaled(F.col(c).cast("double"), m, s).alias(c))
    return matrix.with_df(matrix.df.select(*cols))


def feature_vectors(matrix: CourseMatrix, column: str = "features") -> DataFrame:
    """Key plus a dense vector of every feature, label included."""
    exprs = [e.cast("double") for _, e in matrix.flat_features(include_label=True)]
    return matrix.df.select(matrix.key, array_to_vector(F.array(*exprs)).alias(column))


#: Partitions whose sums the driver adds up itself.
MAX_PARTIAL_SUMS = 64
#: Rows that are worth a task of their own in a k-means pass, which compares each with the centres of every fit.
FIT_ROWS = 4000
#: Bytes of the vectors that are stored, and compared, together.
BLOCK_BYTES = 1 << 18


@dataclass
class Clustering:
    centres: np.ndarray
    cost: float
    seed: int


def in_blocks(points: DataFrame) -> DataFrame:
    """The rows (key, v) packed into persisted blocks, which passes read without converting numbers."""
    parts = min(math.ceil(points.count() / FIT_ROWS), 2 * points.sparkSession.sparkContext.defaultParallelism)
    if parts > points.rdd.getNumPartitions():
        points = points.repartition(parts, "key")

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                keys = np.asarray(batch.column("key"), np.int64)
                x = np.asarray(batch.column("v").flatten(), float).reshape(len(keys), -1)
                step = max(1, BLOCK_BYTES // (8 * x.shape[1] + 8))
                for s in range(0, len(x), step):
                    yield pa.record_batch({"keys": pa.array([keys[s:s + step].tobytes()]), "v": pa.array([x[s:s + step].tobytes()])})

    return persisted(points.mapInArrow(pack, "keys binary, v binary"))


def _unpacked(batches):
    """(keys, vectors) of each block."""
    for batch in batches:
        for keys, v in zip(batch.column("keys"), batch.column("v")):
            keys = np.frombuffer(keys.as_buffer(), np.int64)
            yield keys, np.frombuffer(v.as_buffer(), float).reshape(len(keys), -1)


def _squared(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return ((x[:, None] - centres[None]) ** 2).sum(2)


def _chance(keys: np.ndarray, seed: int) -> np.ndarray:
    """An even draw from 0 to 1 for each key; the same one wherever the row is."""
    x = keys.astype(np.uint64) ^ np.uint64((seed * 0x9E3779B97F4A7C15) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def _summed(blocks: DataFrame, add, size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``add(batches)`` returns for each partition.

    Few partitions send theirs straight to the driver, which saves a shuffle in every
    pass; many are summed before.
    """
    few = blocks.rdd.getNumPartitions() <= MAX_PARTIAL_SUMS

    def partial(batches):
        total = add(batches)
        if few:
            yield pa.record_batch({"place": pa.array([0], pa.int64()), "total": pa.array([total.tolist()], pa.list_(pa.float64()))})
        else:
            yield pa.record_batch({"place": pa.array(np.arange(size)), "total": pa.array(total[:, None].tolist(), pa.list_(pa.float64()))})

    sums = blocks.mapInArrow(partial, "place long, total array<double>")
    if few:
        return sum((np.array(r["total"]) for r in sums.collect()), np.zeros(size))
    out = np.zeros(size)
    for r in sums.groupBy("place").agg(F.sum(F.col("total")[0]).alias("s")).collect():
        out[r["place"]] = r["s"]
    return out


def first_centres(blocks: DataFrame, k: int, seeds: list[int]) -> list[np.ndarray]:
    """``k`` rows of the blocks for each seed, each drawn by its squared distance from those before.

    One pass adds a centre for all seeds. A task offers its best draw per seed (the least
    -log(chance) / weight), which gives the same rows however they are partitioned. The first
    j of them are a start for j clusters. Fewer rows are returned where all rows are centres.
    """
    centres: list[np.ndarray] = [np.zeros((0, 0))] * len(seeds)
    for nth in range(k):
        def offer(batches):
            best: dict = {}
            for keys, x in _unpacked(batches):
                for i, seed in enumerate(seeds):
                    weight = _squared(x, centres[i]).min(1) if nth else np.ones(len(x))
                    with np.errstate(divide="ignore"):
                        draw = -np.log(_chance(keys, seed * 1009 + nth)) / weight
                    at = int(np.lexsort((keys, draw))[0])
                    if np.isfinite(draw[at]):
                        best[i] = min(best.get(i, (np.inf, 0, None)), (float(draw[at]), int(keys[at]), x[at].tolist()))
            if best:
                yield pa.record_batch({"start": pa.array(list(best), pa.int32()),
                                       "best": pa.array([dict(zip(("draw", "key", "v"), b)) for b in best.values()],
                                                        pa.struct({"draw": pa.float64(), "key": pa.int64(), "v": pa.list_(pa.float64())}))})

        found = (blocks.mapInArrow(offer, "start int, best struct<draw: double, key: long, v: array<double>>")
                 .groupBy("start").agg(F.min("best").alias("best")).collect())
        for r in found:
            row = np.array([r["best"]["v"]])
            centres[r["start"]] = np.concatenate([centres[r["start"]], row]) if nth else row
    return centres


def _gaps(x: np.ndarray, fits: list[np.ndarray]):
    """For each fit, (centre, row) squared distances less the row's squared length; one matrix product serves all."""
    every = np.concatenate(fits)
    gap = (every ** 2).sum(1)[:, None] - 2 * (every @ x.T)
    at = 0
    for centres in fits:
        yield gap[at:at + len(centres)]
        at += len(centres)


def _member_sums(batches, fits: list[np.ndarray]) -> np.ndarray:
    """For each centre of each fit, the sum of its rows and their number; ties go to the first centre."""
    first = np.cumsum([0] + [len(c) for c in fits])
    total = np.zeros((first[-1], fits[0].shape[1] + 1))
    for _, x in _unpacked(batches):
        member = np.empty((first[-1], len(x)))
        for a, b, gap in zip(first, first[1:], _gaps(x, fits)):
            np.equal(gap, gap.min(0), out=member[a:b], casting="unsafe")
        if member.sum() > len(fits) * len(x):
            member[:] = 0
            for a, gap in zip(first, _gaps(x, fits)):
                member[a + gap.argmin(0), np.arange(len(x))] = 1
        total += member @ np.column_stack([x, np.ones(len(x))])
    return total.reshape(-1)


def _costs(batches, fits: list[np.ndarray]) -> np.ndarray:
    """For each fit, the sum of squared distances to the nearest centre, taken from differences."""
    total = np.zeros(len(fits))
    for _, x in _unpacked(batches):
        total += [((x - centres[gap.argmin(0)]) ** 2).sum() for centres, gap in zip(fits, _gaps(x, fits))]
    return total


def kmeans_fits(points: DataFrame, ks: list[int], seed: int = 42, starts: int = 10, max_iter: int = 300,
                tol: float = 1e-4) -> list[tuple[int, Clustering]]:
    """Every (k, start) k-means fit (Euclidean) of the rows (key, v), start ``i`` seeded ``seed + i``.

    All fits advance together: a pass over the rows assigns them to the centres of every
    unfinished fit and returns their sums, so the number of jobs is that of the slowest fit.
    A fit is finished when no centre moves by more than ``tol``. A centre without rows
    stays. The cost is the sum of squared distances to the nearest final centre. With no
    rows there are no fits.
    """
    seeds = [seed + i for i in range(starts)]
    blocks = in_blocks(points)
    begun = first_centres(blocks, max(ks), seeds)
    if not begun[0].size:
        blocks.unpersist()
        return []
    tasks = [(k, i) for k in ks for i in range(starts)]
    centres = [begun[i][:k] for k, i in tasks]
    moving = list(range(len(tasks)))
    for _ in range(max_iter):
        total = _summed(blocks, lambda batches: _member_sums(batches, [centres[t] for t in moving]),
                        sum(centres[t].size + len(centres[t]) for t in moving))
        sums, still, at = total.reshape(-1, centres[0].shape[1] + 1), [], 0
        for t in moving:
            own, at = sums[at:at + len(centres[t])], at + len(centres[t])
            new = np.where(own[:, -1:] > 0, own[:, :-1] / np.maximum(own[:, -1:], 1), centres[t])
            if np.sqrt(((new - centres[t]) ** 2).sum(1)).max() > tol:
                still.append(t)
                centres[t] = new
        moving = still
        if not moving:
            break
    costs = _summed(blocks, lambda batches: _costs(batches, centres), len(centres))
    blocks.unpersist()
    return [(k, Clustering(centres[t], float(costs[t]), seeds[i])) for t, (k, i) in enumerate(tasks)]


def best_kmeans_per_k(points: DataFrame, ks: list[int], seed: int = 42, starts: int = 10,
                      max_iter: int = 300, tol: float = 1e-4) -> dict[int, Clustering]:
    """For each k, the lowest-cost of ``starts`` seeded runs; ties in cost go to the smaller seed."""
    best: dict[int, Clustering] = {}
    for k, c in kmeans_fits(points, ks, seed, starts, max_iter, tol):
        if k not in best or (c.cost, c.seed) < (best[k].cost, best[k].seed):
            best[k] = c
    return best


def nearest_centre(clustering: Clustering | None, v: str | Column = "v") -> Column:
    """The number of the centre nearest to an array column, ties to the smaller number."""
    if clustering is None:
        return F.lit(None).cast("int")
    v = F.col(v) if isinstance(v, str) else v
    gaps = F.array(*[F.aggregate(F.zip_with(v, F.lit(c.tolist()), lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                                 lambda t, x: t + x) for c in clustering.centres])
    return (F.array_position(gaps, F.array_min(gaps)) - 1).cast("int")


def numbered_clusters(assigned: DataFrame, key: str, raw: str = "raw_cluster") -> Column:
    """Cluster ids renumbered 0..k-1 in order of each cluster's smallest key."""
    firsts = assigned.groupBy(raw).agg(F.min(key).alias("first")).collect()
    order = sorted(firsts, key=lambda r: r["first"])
    if not order:
        return F.lit(None).cast("int")
    pairs = []
    for new_id, r in enumerate(order):
        pairs += [F.lit(r[raw]), F.lit(new_id)]
    return F.try_element_at(F.create_map(*pairs), F.col(raw)).cast("int")


@dataclass
class Projection:
    model: object
    signs: list[float]
    explained: list[float]


def fit_pca(vectors: DataFrame, k: int = 2) -> Projection | None:
    """Top-k principal components of (already centred) vectors; None if there are no vectors.

    Each component is signed so that its largest-magnitude loading is positive.
    """
    if vectors.isEmpty():
        return None
    model = PCA(k=k, inputCol="features", outputCol="pca").fit(vectors)
    pc = model.pc.toArray()
    signs = []
    for j in range(pc.shape[1]):
        col = pc[:, j]
        idx = max(range(len(col)), key=lambda i: abs(col[i]))
        signs.append(1.0 if col[idx] >= 0 else -1.0)
    return Projection(model, signs, [float(v) for v in model.explainedVariance.toArray()])


def project(projection: Projection | None, vectors: DataFrame, names: list[str]) -> DataFrame:
    """``vectors`` with their signed component scores as columns ``names``."""
    if projection is None:
        return vectors.withColumns({n: F.lit(None).cast("double") for n in names})
    arr = vector_to_array(F.col("pca"))
    return projection.model.transform(vectors).withColumns(
        {n: arr[i] * F.lit(s) for i, (n, s) in enumerate(zip(names, projection.signs))})


def points_of(vectors: DataFrame, key: str) -> DataFrame:
    """(key, v) of feature vectors, as k-means takes them."""
    return vectors.select(F.col(key).cast("long").alias("key"), vector_to_array("features").alias("v"))


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fit_vectors(matrix: CourseMatrix) -> DataFrame:
    """Persisted feature vectors, partitioned for iterative fitting."""
    vectors = persisted(feature_vectors(matrix))
    n = vectors.count()
    sized = sized_for_iteration(vectors, n, len(matrix.feature_names(include_label=True)))
    if sized is vectors:
        return vectors
    out = persisted(sized)
    out.count()
    vectors.unpersist()
    return out
