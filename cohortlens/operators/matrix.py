"""The course matrix: one row per course, a label and numeric features.

Share features live in ``map<string,double>`` columns (one entry per category),
which keeps the schema fixed while the set of categories follows the data.
``CourseMatrix`` remembers each map's categories so that models, exports and
profiles can flatten the entries into ``<prefix>_<category>`` features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.shares import entry, zero_map


@dataclass
class MapFeature:
    column: str          # map column, e.g. qe_i15_shares
    prefix: str          # flattened name prefix, e.g. qe_i15
    domain: list[str]    # categories, sorted

    def names(self) -> list[str]:
        return [f"{self.prefix}_{v}" for v in self.domain]


@dataclass
class CourseMatrix:
    df: DataFrame
    key: str = "co_curso"
    label: str | None = "nt_ger"
    maps: dict[str, MapFeature] = field(default_factory=dict)

    def feature_columns(self, include_label: bool = False) -> list[str]:
        """Non-key columns in table order (map columns included as one)."""
        return [c for c in self.df.columns
                if c != self.key and (include_label or c != self.label)]

    def flat_features(self, include_label: bool = False) -> list[tuple[str, Column]]:
        """(name, expression) for every scalar feature and map entry, in order."""
        out: list[tuple[str, Column]] = []
        for c in self.feature_columns(include_label):
            if c in self.maps:
                mf = self.maps[c]
                out += [(n, entry(c, v)) for n, v in zip(mf.names(), mf.domain)]
            else:
                out.append((c, F.col(c).cast("double")))
        return out

    def feature_names(self, include_label: bool = False) -> list[str]:
        return [n for n, _ in self.flat_features(include_label)]

    def flatten(self, include_label: bool = True, positional: bool = False) -> DataFrame:
        """Key plus one double column per feature, map entries spread out.

        Category values may differ only in case ('a' and 'A'), which Spark's
        default case-insensitive resolution would confuse; ``positional``
        names the columns ``_f0, _f1, ...`` in ``feature_names`` order instead.
        """
        flat = self.flat_features(include_label)
        return self.df.select(self.key, *[e.alias(f"_f{i}" if positional else n)
                                          for i, (n, e) in enumerate(flat)])

    def with_df(self, df: DataFrame) -> "CourseMatrix":
        return CourseMatrix(df, self.key, self.label, dict(self.maps))


def join_all(frames: list[DataFrame], key: str, how: str = "inner") -> DataFrame:
    """Chain one-to-one joins of per-key aggregates."""
    return reduce(lambda a, b: a.join(b, key, how), frames)


def fill_zero(matrix: CourseMatrix) -> CourseMatrix:
    """Replace every NULL feature (map entries included) by 0."""
    cols = []
    for c in matrix.df.columns:
        if c == matrix.key:
            cols.append(F.col(c))
        elif c in matrix.maps:
            z = zero_map(matrix.maps[c].domain)
            filled = F.coalesce(F.col(c), z)
            cols.append(F.transform_values(filled, lambda k, v: F.coalesce(v, F.lit(0.0))).alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
    return matrix.with_df(matrix.df.select(*cols))


TARGET_PARTITION_BYTES = 32 * 1024 * 1024


def sized_for_iteration(df: DataFrame, n_rows: int, n_values: int,
                        target_bytes: int = TARGET_PARTITION_BYTES,
                        min_partitions: int = 1) -> DataFrame:
    """Repartition a persisted-to-be frame for iterative model fitting.

    Iterative fits (k-means, trees) launch one job per iteration, so on a
    small course matrix the per-task overhead dominates; on a large one the
    work must spread. The partition count follows the estimated size:
    ``n_rows`` rows of ``n_values`` doubles, about ``target_bytes`` each,
    and never fewer than ``min_partitions``.
    """
    estimate = n_rows * (8 * n_values + 64)
    parts = max(min_partitions, math.ceil(estimate / target_bytes))
    current = df.rdd.getNumPartitions()
    if parts < current:
        return df.coalesce(parts)
    if parts > current:
        return df.repartition(parts)
    return df
