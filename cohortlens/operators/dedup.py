"""Keeping the latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per ``key``: the one with the largest ``order_by``.

    Uses ``max_by`` in a hash aggregation rather than a window, so versions
    of one key are reduced on the map side and no key's rows are sorted
    together in one task. Rows equal in key and order column must be
    copies; any one of them is kept.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    latest = df.groupBy(key).agg(F.max_by(packed, F.col(order_by)).alias("_latest"))
    return latest.select(key, *[F.col("_latest")[c].alias(c) for c in others])
