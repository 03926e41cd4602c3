"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["exam_scores", "perception_answers", "admission_answers", "study_answers",
          "course_catalog", "answer_codebook"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, digits: int = 7) -> Counter:
    out = Counter()
    for r in df.collect():
        d = r.asDict(recursive=True)
        out[tuple((k, _norm(v, digits)) for k, v in d.items())] += 1
    return out


def duck_rows(con, sql: str, digits: int = 7) -> Counter:
    rel = con.sql(sql)
    cols = rel.columns
    out = Counter()
    for row in rel.fetchall():
        out[tuple((c, _norm(v, digits)) for c, v in zip(cols, row))] += 1
    return out


def assert_same(df, con, sql: str, digits: int = 7) -> None:
    a, b = spark_rows(df, digits), duck_rows(con, sql, digits)
    assert sum(a.values()) == sum(b.values()), (sum(a.values()), sum(b.values()))
    only_a, only_b = a - b, b - a
    assert not only_a and not only_b, (list(only_a.items())[:3], list(only_b.items())[:3])
