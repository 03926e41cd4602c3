"""Per-group category shares, kept as one ``map<string,double>`` column.

A share map holds one entry per category seen anywhere in the table, so
every group carries the same keys and an unseen category is 0. Categories
are found with one distinct job, whose result (the answer codes and their
spellings) is brought to the driver; the shares themselves are conditional averages in a
single partial/final aggregation, so a hot group never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def discover_domain(df: DataFrame, value: Column) -> list[str]:
    """Sorted distinct non-NULL values of ``value``, however many there are."""
    rows = df.select(value.alias("v")).where(F.col("v").isNotNull()).distinct().collect()
    return sorted(r["v"] for r in rows)


def share_map(value: Column, domain: list[str], among_answered: bool) -> Column:
    """Aggregate expression: map of category to its share within the group.

    ``among_answered`` divides by the rows whose value is not NULL (shares sum
    to 1); otherwise by all rows, so missing answers keep shares below 1.
    """
    if among_answered:
        denom = F.count(value)
    else:
        denom = F.count(F.lit(1))
    if not domain:
        return F.create_map().cast("map<string,double>")
    answered = denom > 0
    zero = F.lit(0.0)
    shares = [F.when(answered, F.count_if(value == v) / denom).otherwise(zero)
              for v in domain]
    return F.map_from_arrays(F.lit(list(domain)), F.array(*shares).cast("array<double>"))


def zero_map(domain: list[str]) -> Column:
    """A share map with every category at 0."""
    if not domain:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(F.array(*[F.lit(v) for v in domain]),
                             F.array(*[F.lit(0.0) for _ in domain]))


def entry(map_col: str | Column, key: str) -> Column:
    """One entry of a share map (NULL when the key is absent)."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    return F.try_element_at(m, F.lit(key))
