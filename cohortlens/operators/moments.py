"""Co-moments of many columns with gaps, in one pass over the rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_sums(df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every two columns, over the rows that have both: their number, the sum of the first, the sum of products.

    ``df`` holds small whole numbers or NULL. Each task reduces its rows to three
    matrices, which are added up; all sums are exact.
    """
    width = len(df.columns)

    def add(batches):
        total = np.zeros((3, width, width), np.int64)
        for batch in batches:
            x = np.column_stack([np.asarray(c.fill_null(0), np.float64) for c in batch.columns])
            have = np.column_stack([np.asarray(c.is_valid(), np.float64) for c in batch.columns])
            total += np.stack([have.T @ have, x.T @ have, x.T @ x]).astype(np.int64)
        yield pa.record_batch({"place": pa.array(np.arange(total.size)), "total": pa.array(total.reshape(-1))})

    out = np.zeros((3, width, width), np.int64)
    for r in df.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        out.flat[r["place"]] = r["total"]
    return out[0], out[1], out[2]


def covariances(n: np.ndarray, first: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Sample covariance of every two columns from their ``pair_sums``; NaN with fewer than two common rows."""
    out = np.full(n.shape, np.nan)
    for i, j in zip(*np.nonzero(n > 1)):
        rows = int(n[i, j])
        out[i, j] = (rows * int(products[i, j]) - int(first[i, j]) * int(first[j, i])) / (rows * (rows - 1))
    return out


def _positive(values: np.ndarray) -> float | None:
    """The sum of the values, unless it is missing or not above 0 but for rounding."""
    flat = values.reshape(-1).tolist()
    if any(math.isnan(v) for v in flat):
        return None
    total = math.fsum(flat)
    return total if total > 1e-12 * math.fsum(map(abs, flat)) else None


def cronbach_alpha(cov: np.ndarray) -> float | None:
    """Cronbach's alpha of items with these covariances; None if it is undefined."""
    k, total = len(cov), _positive(cov)
    if k < 2 or total is None:
        return None
    return k / (k - 1) * (1 - math.fsum(np.diag(cov)) / total)


def item_rest_correlation(cov: np.ndarray, item: int) -> float | None:
    """Correlation of an item with the sum of the others; None if it is undefined."""
    others = np.delete(np.arange(len(cov)), item)
    rest, own = _positive(cov[np.ix_(others, others)]), _positive(cov[item, item:item + 1])
    if rest is None or own is None or np.isnan(cov[item]).any():
        return None
    return math.fsum(cov[item, others]) / math.sqrt(own * rest)
