"""Frequent values of columns of any cardinality, found with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _trim(counted: pa.Table, counters: int) -> tuple[pa.Table, int]:
    """The table with at most ``counters`` values, and by how much each count was lowered for that."""
    if len(counted) <= counters:
        return counted, 0
    count = counted.column("n").to_numpy()
    lowered = int(np.partition(count, len(count) - counters - 1)[len(count) - counters - 1])
    left = pa.table({"value": counted.column("value"), "n": pa.array(count - lowered)})
    return left.filter(pa.array(count > lowered)), lowered


def frequent_values(df: DataFrame, columns: list[str], error: float) -> DataFrame:
    """(column, value, at_least, at_most): bounds of how often each candidate value occurs.

    Every non-NULL value that fills more than ``error`` of the rows is among the
    candidates, and its bounds differ by at most ``error`` of the rows. Each task keeps
    1 / ``error`` counters a column; when more values turn up, all counts are lowered
    alike until enough reach zero (Misra and Gries). Such summaries may be added up, so
    the shuffle carries a bounded number of rows per task, however many distinct values
    there are. A column with no more values than counters is counted exactly.
    """
    counters = math.ceil(1 / error)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = pa.table({"value": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        kept, lost = {c: empty for c in columns}, dict.fromkeys(columns, 0)
        for batch in batches:
            for place, c in enumerate(columns):
                values = batch.column(place).cast(pa.string()).drop_null()
                new = pa.table({"value": values, "n": pa.array(np.ones(len(values), np.int64))})
                counted = pa.concat_tables([kept[c], new]).group_by("value").aggregate([("n", "sum")])
                kept[c], lowered = _trim(counted.rename_columns({"n_sum": "n"}), counters)
                lost[c] += lowered
        for c in columns:
            rows = len(kept[c]) + 1  # the last one, without a value, tells what was lost
            yield pa.record_batch({"column": pa.array([c] * rows),
                                   "value": pa.array(kept[c].column("value").to_pylist() + [None], pa.string()),
                                   "n": pa.array(kept[c].column("n").to_pylist() + [lost[c]], pa.int64())})

    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    sums = (text.mapInArrow(summarise, "column string, value string, n long")
            .groupBy("column", "value").agg(F.sum("n").alias("n")))
    lost = sums.where("value IS NULL").select("column", F.col("n").alias("lost"))  # one row a column
    return (sums.where("value IS NOT NULL").join(F.broadcast(lost), "column")
            .select("column", "value", F.col("n").alias("at_least"), (F.col("n") + F.col("lost")).alias("at_most")))
