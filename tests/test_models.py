"""Regression jobs: exact split, least squares, forest and metrics."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.matrix import CourseMatrix, MapFeature
from cohortlens.operators.regression import (bootstrap_band, exact_split, fit_forest, fit_linear,
                                             regression_metrics, trend_line, with_features)
from cohortlens.plans import models


def test_split_is_exact_and_partition_free(spark):
    df = spark.range(1, 12).withColumnRenamed("id", "co_curso")
    one = {r["co_curso"] for r in exact_split(df.coalesce(1), "co_curso").where("is_test").collect()}
    four = {r["co_curso"] for r in exact_split(df.repartition(4), "co_curso").where("is_test").collect()}
    assert one == four and len(one) == 3


@pytest.mark.parametrize("n", [1, 5, 15, 997])
def test_split_size_is_ceil(spark, n):
    df = spark.range(n).withColumnRenamed("id", "co_curso")
    assert exact_split(df, "co_curso").where("is_test").count() == math.ceil(0.2 * n)


def _share_matrix(spark, n=60, seed=3):
    rng = np.random.default_rng(seed)
    a = rng.random(n)
    b = rng.random(n) * (1 - a)
    c = 1 - a - b
    x = rng.normal(size=n)
    y = 10 + 3 * a - 2 * b + 0.5 * x + rng.normal(scale=0.1, size=n)
    rows = [(i, float(y[i]), float(x[i]), {"A": float(a[i]), "B": float(b[i]), "C": float(c[i]),
                                            "D": 0.0}) for i in range(n)]
    df = spark.createDataFrame(rows, "co_curso long, nt_ger double, x double, "
                                     "s_shares map<string,double>")
    return CourseMatrix(df, "co_curso", "nt_ger", {"s_shares": MapFeature("s_shares", "s",
                                                                          ["A", "B", "C", "D"])})


def test_linear_predictions_match_lstsq(spark):
    m = _share_matrix(spark)
    data = exact_split(with_features(m), "co_curso")
    train = data.where(~F.col("is_test"))
    model = fit_linear(train)
    pred = {r["co_curso"]: r["prediction"] for r in model.transform(data.where("is_test")).collect()}
    rows = {r["co_curso"]: (r["label"], r["features"].toArray(), r["is_test"]) for r in data.collect()}
    xtr = np.array([np.r_[1.0, f] for y, f, t in rows.values() if not t])
    ytr = np.array([y for y, f, t in rows.values() if not t])
    beta = np.linalg.lstsq(xtr, ytr, rcond=None)[0]
    for k, p in pred.items():
        expected = np.r_[1.0, rows[k][1]] @ beta
        assert p == pytest.approx(expected, rel=1e-5)


def test_r2_edge_cases(spark):
    def r2(pairs):
        df = spark.createDataFrame(pairs, "nt_ger double, prediction double")
        return regression_metrics(df).first()["r2"]
    assert r2([(1.0, 1.0), (1.0, 1.0)]) == 1.0
    assert r2([(1.0, 2.0), (1.0, 1.0)]) == 0.0
    assert r2([(1.0, 1.0)]) is None
    assert r2([(1.0, 3.0), (2.0, 0.0)]) < 0


def test_forest_ranks_planted_feature_first(spark):
    rng = np.random.default_rng(7)
    n = 300
    rows = []
    for i in range(n):
        signal, noise1, noise2 = rng.random(), rng.random(), rng.random()
        y = (10.0 if signal > 0.5 else 0.0) + rng.normal(scale=0.3)
        rows.append((i, y, signal, noise1, noise2))
    df = spark.createDataFrame(rows, "co_curso long, nt_ger double, signal double, n1 double, n2 double")
    m = CourseMatrix(df, "co_curso", "nt_ger", {})
    data = exact_split(with_features(m), "co_curso")
    forest = fit_forest(data.where(~F.col("is_test")), num_trees=20, max_depth=5)
    imp = forest.featureImportances.toArray()
    assert imp.argmax() == 0 and imp.sum() == pytest.approx(1.0)
    pred = forest.transform(data.where("is_test")).withColumnRenamed("label", "nt_ger")
    assert regression_metrics(pred).first()["r2"] > 0.5


def test_model_comparison_on_tables(spark, mid_dir):
    metrics = {(r["model"], r["metric"]): r["value"]
               for r in models.model_comparison_core(spark, mid_dir).collect()}
    n = metrics[("linear", "n_train")] + metrics[("linear", "n_test")]
    assert metrics[("linear", "n_test")] == math.ceil(0.2 * n)
    assert metrics[("forest", "r2")] > 0
    imps = [v for (model, k), v in metrics.items() if k.startswith("importance_")]
    assert all(v >= 0 for v in imps) and sum(imps) == pytest.approx(1.0, abs=1e-6)
    assert ("forest", "importance_qe_i15_A") in metrics


def test_top15_wide(spark, mid_dir):
    top = models.top15_importances_wide(spark, mid_dir).orderBy("rank").collect()
    assert len(top) == 15
    assert len(top) <= 15
    values = [r["importance"] for r in top]
    assert values == sorted(values, reverse=True)


def test_trend_line_and_band(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(1, 5, 200)
    y = 20 + 5 * x + rng.normal(scale=2.0, size=200)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "co_curso long, x double, y double")
    line = trend_line(df, "x", "y").first()
    slope, icept = np.polyfit(x, y, 1)
    assert line["slope"] == pytest.approx(slope) and line["intercept"] == pytest.approx(icept)
    band = bootstrap_band(df, "co_curso", "x", "y").orderBy("grid_index").collect()
    assert len(band) == 100 and band[0]["x"] == pytest.approx(x.min())
    assert band[-1]["x"] == pytest.approx(x.max())
    # analytic 95% band of the mean response
    xm, n = x.mean(), len(x)
    resid = y - (icept + slope * x)
    s = math.sqrt((resid ** 2).sum() / (n - 2))
    for r in band:
        assert r["lower"] <= r["fit"] <= r["upper"]
        half = 1.96 * s * math.sqrt(1 / n + (r["x"] - xm) ** 2 / ((x - xm) ** 2).sum())
        assert (r["upper"] - r["lower"]) == pytest.approx(2 * half, rel=0.25)
    again = bootstrap_band(df, "co_curso", "x", "y").orderBy("grid_index").collect()
    assert again == band


def test_constant_x_gives_null_line(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 2.0, 5.0)], "co_curso long, x double, y double")
    line = trend_line(df, "x", "y").first()
    assert line["slope"] is None and line["intercept"] is None


def test_forest_does_not_depend_on_partitions(spark):
    matrix = _share_matrix(spark, 90)
    found = []
    for parts in (1, 7):
        compared = models.compare_models(matrix.with_df(matrix.df.repartition(parts)), top_importances=3)
        found.append({r.co_curso: r.prediction for r in compared.forest_predictions.collect()})
        listed = [r.value for r in compared.metrics.collect() if r.metric.startswith("importance_")]
        assert len(listed) == 3 and listed == sorted(listed, reverse=True)
    assert len(found[0]) == 18 and found[0] == pytest.approx(found[1], rel=1e-9)


def test_wide_comparison_lists_fifteen_importances(spark, mid_dir):
    got = {(r.model, r.metric): r.value for r in models.model_comparison_wide(spark, mid_dir).collect()}
    courses = models.load_wide_matrix(spark, mid_dir).df.count()
    for model in ("linear", "forest"):
        assert got[model, "n_test"] == math.ceil(0.2 * courses)
        assert got[model, "n_train"] == courses - got[model, "n_test"]
    listed = [v for (_, metric), v in got.items() if metric.startswith("importance_")]
    assert len(listed) == 15 and all(0 <= v <= 1 for v in listed)
