"""Feature jobs against their DuckDB statements, plus hand-sized cases."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.parsing import normalize_code, parse_number
from cohortlens.plans import features as fx
from cohortlens.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck

JOBS = {
    "valid_scores": fx.valid_scores_job,
    "course_score_means": fx.course_score_means_job,
    "sentinel_free_ratings": fx.sentinel_free_ratings_job,
    "course_rating_means": fx.course_rating_means_job,
    "study_effort_ordinal": fx.study_effort_job,
    "admission_shares": fx.admission_shares_job,
    "course_features_core": fx.course_features_core,
    "segmentation_features": fx.segmentation_features,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, mid_dir, name):
    assert_same(JOBS[name](spark, mid_dir), duck(mid_dir), reference_sql(name))


@pytest.mark.parametrize("name", ["course_features_core", "segmentation_features"])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(JOBS[name](spark, odd), duck(odd), reference_sql(name))


def test_parse_number(spark):
    vals = [" 5 ", "1e2", "abc", "", ".", "5,5", "NaN", "1d", "6F", "-", None, "+4.5", "6.0"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [5.0, 100.0, None, None, None, None, None, None, None, None, None, 4.5, 6.0]


def test_normalize_code(spark):
    df = spark.createDataFrame([("\ta \n",), (" b ",), (None,), ("",)], "v string")
    got = [r[0] for r in df.select(normalize_code("v")).collect()]
    assert got == ["A", "B", None, ""]


def _hand_tables(spark):
    """The three-matrix hand case: courses 1..4 with zeros, off-scale codes and gaps."""
    exam = spark.createDataFrame(
        [(1, "40", "A"), (1, "60", None), (1, "0", "B"), (1, None, "A"), (2, "70", "B"),
         (3, "0", "A"), (4, "30", "A")], "co_curso long, nt_ger string, co_rs_i1 string")
    perception = spark.createDataFrame(
        [(1, "4", "2", "1"), (1, "5", "4", "6"), (1, "6", "1", "1"), (1, "2", None, "3"),
         (2, "3", "5", None), (3, "1", "1", "1"), (4, "7", "2", "2")],
        "co_curso long, qe_i63 string, qe_i57 string, qe_i30 string")
    admission = spark.createDataFrame(
        [(1, "A"), (1, " a "), (1, "B"), (1, "B"), (1, None), (2, "B"), (3, "C"), (4, "A")],
        "co_curso long, qe_i15 string")
    study = spark.createDataFrame(
        [(1, "A"), (1, " d"), (1, "X"), (2, "E"), (3, "B"), (4, "C")],
        "co_curso long, qe_i23 string")
    return exam, perception, admission, study


def test_core_hand_case(spark):
    m = fx.core_matrix(*_hand_tables(spark))
    rows = {r["co_curso"]: r.asDict() for r in m.df.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["nt_ger"] == 50 and rows[1]["qe_i63"] == 4.5 and rows[1]["qe_i57"] == 3
    assert rows[1]["qe_i15_shares"] == {"A": 0.5, "B": 0.5, "C": 0.0}
    assert rows[1]["qe_i23_ordinal"] == 2.5
    assert rows[2]["qe_i15_shares"] == {"A": 0.0, "B": 1.0, "C": 0.0}
    assert rows[2]["qe_i23_ordinal"] == 5


def test_wide_hand_case(spark):
    m = fx.wide_matrix(*_hand_tables(spark))
    rows = {r["co_curso"]: r.asDict() for r in m.df.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["co_rs_i1_shares"] == {"A": 0.5, "B": 0.25}
    assert (rows[1]["qe_i63"], rows[1]["qe_i57"], rows[1]["qe_i30"]) == (3, 2, 2)
    assert rows[2]["co_rs_i1_shares"] == {"A": 0.0, "B": 1.0}
    assert (rows[2]["qe_i63"], rows[2]["qe_i57"], rows[2]["qe_i30"]) == (3, 5, 0)


def test_wide_without_fill_keeps_null(spark):
    m = fx.wide_matrix(*_hand_tables(spark), fill=False)
    row = m.df.where(F.col("co_curso") == 2).first()
    assert row["qe_i30"] is None


def test_segmentation_hand_case(spark):
    exam, perception, admission, _ = _hand_tables(spark)
    m = fx.segmentation_matrix(exam, perception, admission)
    rows = {r["co_curso"]: r.asDict() for r in m.df.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["nt_ger"] == pytest.approx(100 / 3)
    assert rows[3]["nt_ger"] == 0
    infra = {k: v for k, v in rows[1]["qe_i63_shares"].items() if v}
    assert infra == {"2": 0.25, "4": 0.25, "5": 0.25, "6": 0.25}
    adm = {k: v for k, v in rows[1]["qe_i15_shares"].items() if v}
    assert adm == {" a ": 0.25, "A": 0.25, "B": 0.5}


def test_shares_hold_every_spelling(spark):
    from cohortlens.operators.shares import discover_domain, share_map
    df = spark.createDataFrame([(i % 2, f"answer {i:04d}") for i in range(2500)], "k long, v string")
    domain = discover_domain(df, F.col("v"))
    got = df.groupBy("k").agg(share_map(F.col("v"), domain, True).alias("m")).collect()
    assert len(domain) == 2500
    assert all(len(r.m) == 2500 and abs(sum(r.m.values()) - 1) < 1e-9 for r in got)
