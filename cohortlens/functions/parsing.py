"""Parsing dirty survey text into numbers and clean codes.

All helpers return Spark Column expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII blanks, vertical tab, next-line and every
# separator character (no-break space, en/em spaces, line/paragraph separators).
_SPACE = r"[\s\p{Z}\x{0B}\x{85}]"
_EDGE_SPACE = rf"^{_SPACE}+|{_SPACE}+$"

# A number: optional sign, digits with an optional '.' fraction, optional
# exponent, with optional white space around it (the number is group 1).
NUMBER_PATTERN = rf"^{_SPACE}*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?){_SPACE}*$"

# Study hours A..E on an ordered 1..5 scale.
STUDY_HOURS_ORDINAL = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, NBSP)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_code(c: str | Column) -> Column:
    """Trim Unicode white space and upper-case; NULL stays NULL."""
    return F.upper(strip_space(c))


def parse_number(c: str | Column) -> Column:
    """Text to double; anything that is not a plain number becomes NULL.

    ``' 5 '`` is 5 and ``'1e2'`` is 100, while ``'NaN'``, ``'5,5'``, ``''``,
    ``'.'``, ``'-'``, ``'1d'`` and ``'6F'`` are NULL. A plain cast would accept
    some of those (``'NaN'``, ``'1d'``), so the number is extracted by pattern
    first; a non-match extracts ``''``, which casts to NULL. One regex call per
    value keeps wide aggregations small enough for code generation.
    """
    return F.regexp_extract(_col(c).cast("string"), NUMBER_PATTERN, 1).try_cast("double")


def ordinal_code(c: str | Column, mapping: dict[str, int] | None = None) -> Column:
    """Map a normalised letter code to its ordinal; unknown codes give NULL."""
    mapping = mapping or STUDY_HOURS_ORDINAL
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), normalize_code(c)).cast("double")


def is_code_in(c: str | Column, codes: list[str]) -> Column:
    """True when the raw text equals one of ``codes`` exactly."""
    return _col(c).isin(codes)
