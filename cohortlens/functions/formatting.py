"""Text formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(decimals: int) -> str:
    return "0." + "0" * decimals if decimals > 0 else "0"


def format_fixed(c: str | Column, decimals: int) -> Column:
    """Fixed decimals, rounded half-to-even on the binary value, no grouping."""
    return F.call_function("format_number", _col(c), F.lit(_pattern(decimals)))


def format_percent(c: str | Column, decimals: int) -> Column:
    """Times 100 with fixed decimals and a '%' sign (0.3333 -> '33.33%')."""
    return F.concat(format_fixed(_col(c) * 100, decimals), F.lit("%"))


def round_half_even(c: str | Column, decimals: int = 2) -> Column:
    """Round to ``decimals`` places, ties to even."""
    return F.bround(_col(c), decimals)


def cluster_name(c: str | Column) -> Column:
    """Zero-based cluster id to 'Cluster <id>'."""
    return F.concat(F.lit("Cluster "), _col(c).cast("string"))
