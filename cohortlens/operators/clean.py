"""Row filters used before aggregation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.parsing import parse_number

OFF_SCALE_CODES = (6, 7, 8)


def valid_score(c: str | Column) -> Column:
    """The parsed score when it is present and above zero, else NULL."""
    v = parse_number(c)
    return F.when(v > 0, v)


def keep_valid_scores(df: DataFrame, score: str = "nt_ger") -> DataFrame:
    """Rows whose score parses to a number above zero, the score as a double."""
    return df.withColumn(score, valid_score(score)).where(F.col(score).isNotNull())


def no_off_scale(columns: list[str], codes: tuple[int, ...] = OFF_SCALE_CODES) -> Column:
    """True unless one of the (already numeric) columns equals an off-scale code.

    NULL and other out-of-range values do not drop the row: a plain
    ``NOT IN`` would be NULL for a NULL answer, hence the explicit branch.
    """
    conds = [F.col(c).isNull() | ~F.col(c).isin(list(codes)) for c in columns]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def parse_ratings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each rating column by its parsed numeric value."""
    return df.withColumns({c: parse_number(c) for c in columns})


def sentinel_free(df: DataFrame, columns: list[str],
                  codes: tuple[int, ...] = OFF_SCALE_CODES) -> DataFrame:
    """Ratings parsed as numbers; rows with any off-scale code dropped."""
    return parse_ratings(df, columns).where(no_off_scale(columns, codes))


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL in ``columns`` (an empty string is not missing)."""
    return df.dropna(how="any", subset=columns)
