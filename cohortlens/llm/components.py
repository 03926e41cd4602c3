"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.blocks import save

#: Edges that a task gathers before it joins them to the components it has found so far.
GATHERED_EDGES = 1 << 20


def small_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges and the smallest node each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of a partition as one edge from each node to the smallest it is connected with there."""
    a, b, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

    def joined():
        node, least = small_components(np.concatenate(a), np.concatenate(b))
        return [node[node != least]], [least[node != least]]

    for batch in batches:
        a.append(np.asarray(batch.column("a"), np.int64))
        b.append(np.asarray(batch.column("b"), np.int64))
        size += batch.num_rows
        if size > GATHERED_EDGES + len(a[0]):
            (a, b), size = joined(), 0
    a, b = joined()
    for i in range(0, len(a[0]), 1 << 16):
        yield pa.record_batch({"a": pa.array(a[0][i:i + (1 << 16)]), "b": pa.array(b[0][i:i + (1 << 16)])})


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of the undirected edges (a, b); a component is its smallest id.

    In each round an edge to a node moves on to the smallest neighbour of that node, and
    each partition then shortens the paths it holds, until every node points at the
    smallest one. Each round is saved, so lost executors only repeat their own tasks. Only
    counts reach the driver.
    """
    edges = save(edges.select("a", "b").where("a <> b").mapInArrow(_shortened, "a long, b long"), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        # a node's own edges stay in one partition, where two of them join what they lead to
        moved = edges.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b")).repartition("a")
        edges = save(moved.mapInArrow(_shortened, "a long, b long"), "links")
