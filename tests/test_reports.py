"""Legend labels, chart tables, previews, scan limits and exported rules."""

import json

import pytest

from cohortlens.operators.matrix import CourseMatrix, MapFeature
from cohortlens.plans import association, quality
from cohortlens.plans.features import load_segmentation_matrix


def _matrix(spark, domain=("A", "B")):
    """Courses at, just below and above each threshold, and one without a rating."""
    rows = [(1, 50.0, 4.0, 1.5, 0.5), (2, 40.0, 3.999999, 2.0, 0.499999), (3, None, None, None, 0.0), (4, 60.0, 4.5, 5.0, 1.0)]
    df = spark.createDataFrame(
        [(c, score, rating, effort, {k: (a if k == "A" else 1 - a) for k in domain}) for c, score, rating, effort, a in rows],
        "co_curso long, nt_ger double, qe_i63 double, qe_i23_ordinal double, qe_i15_shares map<string,double>")
    return CourseMatrix(df, "co_curso", "nt_ger", {"qe_i15_shares": MapFeature("qe_i15_shares", "qe_i15", list(domain))})


def _legend(df):
    return {r.co_curso: r.categoria_legenda for r in df.collect()}


def test_scan_limits(spark, small_dir):
    def scan(limit):
        return [r.resp_id for r in quality.scan_columns_filtered(
            spark, small_dir, columns=["resp_id"], filters={"tp_pres": 555}, limit=limit, order_by=["resp_id"]).collect()]

    everyone = sorted(r.resp_id for r in spark.read.parquet(f"{small_dir}/exam_scores.parquet").where("tp_pres = 555").collect())
    assert sorted(scan(None)) == sorted(scan(0)) == everyone
    assert scan(7) == everyone[:7]
    assert scan(-1) == []
    assert scan(len(everyone) + 5) == everyone


def test_rules_are_written_as_records(spark, small_dir, tmp_path):
    rules = association.rules_records(spark, small_dir, str(tmp_path / "rules")).collect()
    written = [json.loads(line) for f in (tmp_path / "rules").glob("*.json") for line in f.read_text().splitlines()]
    by = lambda r: (r["antecedents"], r["consequents"])
    assert rules and [r["support"] for r in sorted(written, key=by)] == [r["support"] for r in sorted(rules, key=by)]
    assert sorted(map(by, written)) == sorted(map(by, rules))
    assert all(r["support"] >= 0.05 and r["confidence"] >= 0.5 for r in written)
