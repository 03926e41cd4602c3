"""Exact top-k inner-product search with cover trees over queries and data."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows in one tree.
BLOCK_ROWS = 8192
#: Points that a node compares directly instead of splitting further.
LEAF_ROWS = 128
#: A child's covering radius over its parent's.
SHRINK = 0.7


class Node(NamedTuple):
    centre: np.ndarray
    norm: float
    radius: float
    rows: np.ndarray
    children: list


def build(points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """A cover tree: the children of a node are centred on its own points, at least
    ``SHRINK`` times its radius apart, and each of its points lies within that distance
    of its child's centre."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    away = np.sqrt(((points[rows] - points[centre]) ** 2).sum(1))
    radius = float(away.max())
    children: list[Node] = []
    if len(rows) > LEAF_ROWS and radius > 0:
        reach, left, at = SHRINK * radius, rows, centre
        gap = away
        while len(left):
            near = gap <= reach
            children.append(build(points, left[near], at))
            left = left[~near]
            if len(left):
                at = int(left[0])
                gap = np.sqrt(((points[left] - points[at]) ** 2).sum(1))
        if len(children) > len(rows) // 4:  # points too far apart to share children
            children = []
    return Node(points[centre], float(np.sqrt((points[centre] ** 2).sum())), radius, rows, children)


def top_k(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
    """(query row, id, score) of the k largest integer inner products of each query, ties to smaller ids.

    Both sides must be whole numbers. Pairs of nodes are visited in the order of the
    largest score they could hold, |q||p| being bounded by centres and covering radii, and
    skipped if that is below the worst kth score of the query node's queries.
    """
    by_id = np.argsort(ids, kind="stable")
    points, ids = points[by_id].astype(float), ids[by_id]
    queries = queries.astype(float)
    best = np.full((len(queries), k), -np.inf)
    where = np.full((len(queries), k), len(ids))

    def bound(q: Node, p: Node) -> float:
        top = q.centre @ p.centre + q.norm * p.radius + p.norm * q.radius + q.radius * p.radius
        return float(top) + 1e-9 * abs(float(top)) + 1e-6

    def compare(q: Node, p: Node) -> None:
        rows = np.sort(p.rows)
        score = queries[q.rows] @ points[rows].T
        score[query_ids[q.rows][:, None] == ids[rows][None]] = -np.inf
        score = np.concatenate([best[q.rows], score], 1)
        place = np.concatenate([where[q.rows], np.broadcast_to(rows, (len(q.rows), len(rows)))], 1)
        order = np.lexsort((place, -score), axis=1)[:, :k]
        best[q.rows], where[q.rows] = np.take_along_axis(score, order, 1), np.take_along_axis(place, order, 1)

    if len(queries) and len(points):
        q, p = build(queries), build(points)
        heap, n = [(-bound(q, p), 0, q, p)], 1
        while heap:
            top, _, q, p = heapq.heappop(heap)
            if -top < best[q.rows, -1].min():
                continue
            if not q.children and not p.children:
                compare(q, p)
                continue
            split_q = q.children and (not p.children or q.radius > p.radius)
            for a, b in ([(c, p) for c in q.children] if split_q else [(q, c) for c in p.children]):
                limit = bound(a, b)
                if limit >= best[a.rows, -1].min():
                    heapq.heappush(heap, (-limit, n, a, b))
                    n += 1
    row, rank = np.nonzero(np.isfinite(best))
    return row, ids[where[row, rank]], best[row, rank].astype(np.int64)


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                             vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The k rows of ``vectors`` with the highest scores for each row of ``queries``.

    Components become floor(scale * x); the score is their exact integer inner product
    (components must stay below 2^20, so that sums are exact). A query's own row is no
    candidate; ties go to the smaller id. Vectors that are null or hold null or non-finite
    components take no part; vectors of different lengths never meet. Returns (query_id,
    rank, id, score), fewer than k rows if there are fewer candidates.
    """
    def clean(df: DataFrame) -> DataFrame:
        x = df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<double>").alias("v"))
        sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        return (x.where(F.col("id").isNotNull() & F.col("v").isNotNull() & sound)
                .select("id", F.transform("v", lambda c: F.floor(c * scale)).alias("v"), F.size("v").alias("dim")))

    data, asked = clean(vectors), clean(queries)
    blocks = max(1, -(-data.count() // BLOCK_ROWS))
    groups = max(1, -(-asked.count() // BLOCK_ROWS))
    # every group of queries visits every block of data
    data = (data.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
            .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    asked = (asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("v").combine_chunks()
        return np.asarray(flat.flatten(), np.int64).reshape(len(flat), -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = np.asarray(left.column("id"))
        if len(left) and len(right):
            row, found, score = top_k(matrix(left), ids, matrix(right), np.asarray(right.column("id")), k)
        else:
            row = found = score = np.zeros(0, np.int64)
        return pa.table({"query_id": pa.array(ids[row] if len(ids) else row, pa.int64()), "id": pa.array(found, pa.int64()),
                         "score": pa.array(score, pa.int64())})

    keys = ["dim", "block", "group"]
    found = asked.groupBy(keys).cogroup(data.groupBy(keys)).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by exact inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_by_inner_product(vectors, vectors.where("vec_id % 50 = 0")).withColumnRenamed("id", "vec_id")
