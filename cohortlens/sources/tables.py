"""Declared schemas and readers for the survey tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers use the declared schema, so Spark plans without inferring types and
prunes every column a job does not touch down at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATING_COLUMNS = [f"qe_i{i}" for i in range(27, 69)]
SOCIOECONOMIC_COLUMNS = [f"co_rs_i{i}" for i in range(1, 10)]
SCORE_COLUMNS = ["nt_ger", "nt_fg", "nt_ce"]

_TS = T.TimestampType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "exam_scores": _schema(
        [("resp_id", _L), ("nu_ano", _I), ("co_curso", _L), ("tp_pres", _I)]
        + [(c, _S) for c in SCORE_COLUMNS]
        + [(c, _S) for c in SOCIOECONOMIC_COLUMNS]
        + [("submitted_at", _TS), ("loaded_at", _TS)]),
    "perception_answers": _schema(
        [("resp_id", _L), ("co_curso", _L)] + [(c, _S) for c in RATING_COLUMNS]
        + [("loaded_at", _TS)]),
    "admission_answers": _schema(
        [("resp_id", _L), ("co_curso", _L), ("qe_i15", _S), ("loaded_at", _TS)]),
    "study_answers": _schema(
        [("resp_id", _L), ("co_curso", _L), ("qe_i23", _S), ("loaded_at", _TS)]),
    "course_catalog": _schema(
        [("co_curso", _L), ("co_ies", _L), ("co_grupo", _I), ("area_name", _S),
         ("co_modalidade", _I), ("co_uf", _S), ("city_name", _S), ("course_name", _S),
         ("n_vagas", _I), ("opened_on", T.DateType())]),
    "answer_codebook": _schema(
        [("question", _S), ("code", _S), ("label", _S), ("ordinal", _I),
         ("off_scale", T.BooleanType())]),
}

RESPONDENT_TABLES = ["exam_scores", "perception_answers", "admission_answers", "study_answers"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class MissingColumnError(ValueError):
    """A table lacks a column its declared schema requires."""


def check_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail when the stored table lacks a declared column.

    Reading the stored schema touches file footers only, not the data.
    """
    stored = set(spark.read.parquet(table_path(data_dir, name)).columns)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in stored]
    if missing:
        raise MissingColumnError(f"{name} lacks declared columns {missing}")


def read_table(spark: SparkSession, data_dir: str, name: str, *,
               validate: bool = False) -> DataFrame:
    """One table with its declared schema (any other table as stored)."""
    path = table_path(data_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    if validate:
        check_columns(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def select_by_prefix(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """The key plus every column whose name starts with ``prefix``, in table order.

    Matching is case-sensitive; with no match only the key is returned.
    """
    return df.select(key, *[c for c in df.columns if c != key and c.startswith(prefix)])
