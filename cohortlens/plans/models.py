"""What drives a course's score: linear and random-forest regression.

The course matrix is built once, persisted, split exactly and both models
are fitted from it. Results come back as DataFrames; the fitted models stay
available on ``ModelComparison`` for callers that want them.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.matrix import CourseMatrix
from cohortlens.operators.regression import (bootstrap_band, exact_split, fit_forest, fit_linear,
                                             regression_metrics, split_sizes, trend_line,
                                             with_features)
from cohortlens.plans.features import Tables, load_core_matrix, load_wide_matrix
from cohortlens.plans.quality import answer_frequencies

log = logging.getLogger(__name__)

METRIC_SCHEMA = "model string, metric string, value double"
IMPORTANCE_SCHEMA = "feature string, importance double, rank int"
PREDICTION_SCHEMA = "co_curso long, nt_ger double, prediction double"


#: Partitions of a small matrix while models are fitted to it.
DESIGN_PARTITIONS = 16
#: Numbers in one partition of a larger one (32 MB).
PARTITION_VALUES = 4 << 20


@dataclass
class ModelComparison:
    matrix: CourseMatrix
    metrics: DataFrame
    importances: DataFrame
    linear_predictions: DataFrame
    forest_predictions: DataFrame
    profiles: dict[str, DataFrame]


def _design(matrix: CourseMatrix, seed: int, test_fraction: float) -> DataFrame:
    """Feature vectors with the split, persisted for both fits.

    The forest draws its samples partition by partition. Courses are therefore dealt by
    their key into a number of partitions that follows from the matrix alone, and sorted
    there, so that the same courses give the same forest on any cluster.
    """
    data = exact_split(with_features(matrix), matrix.key, seed, test_fraction).persist(StorageLevel.MEMORY_AND_DISK)
    values = data.count() * (len(matrix.feature_names()) + 1)
    parts = max(DESIGN_PARTITIONS, math.ceil(values / PARTITION_VALUES))
    out = (data.repartition(parts, matrix.key).sortWithinPartitions(matrix.key)
           .persist(StorageLevel.MEMORY_AND_DISK))
    out.count()
    data.unpersist()
    return out


def _predictions(model, data: DataFrame, key: str, label: str) -> DataFrame:
    test = data.where(F.col("is_test"))
    return model.transform(test).select(key, F.col("label").alias(label),
                                        F.col("prediction").cast("double").alias("prediction"))


def importance_frame(spark: SparkSession, names: list[str], model) -> DataFrame:
    """(feature, importance, rank) from a fitted forest; rank 1 is the largest."""
    values = model.featureImportances.toArray().tolist()
    pairs = sorted(zip(names, values), key=lambda p: (-p[1], p[0]))
    rows = [(n, float(v), i + 1) for i, (n, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def compare_models(matrix: CourseMatrix, seed: int = 42, test_fraction: float = 0.2,
                   top_importances: int | None = None, max_depth: int = 10,
                   profiles: dict[str, DataFrame] | None = None) -> ModelComparison:
    """Fit both models on one exact split; report sizes, R², RMSE and importances."""
    spark = matrix.df.sparkSession
    data = _design(matrix, seed, test_fraction)
    n = data.count()
    n_train, n_test = split_sizes(n, test_fraction)
    train = data.where(~F.col("is_test"))
    names = matrix.feature_names()
    rows = []
    if n_train == 0:
        empty = spark.createDataFrame([], f"{matrix.key} long, {matrix.label} double, prediction double")
        for model_name in ("linear", "forest"):
            rows += [(model_name, "n_train", 0.0), (model_name, "n_test", float(n_test)),
                     (model_name, "r2", None), (model_name, "rmse", None)]
        return ModelComparison(matrix, spark.createDataFrame(rows, METRIC_SCHEMA),
                               spark.createDataFrame([], IMPORTANCE_SCHEMA), empty, empty,
                               profiles or {})
    linear = fit_linear(train)
    forest = fit_forest(train, max_depth=max_depth, seed=seed)
    preds = {"linear": _predictions(linear, data, matrix.key, matrix.label),
             "forest": _predictions(forest, data, matrix.key, matrix.label)}
    for model_name, pred in preds.items():
        m = regression_metrics(pred, matrix.label).first()
        rows += [(model_name, "n_train", float(n_train)), (model_name, "n_test", float(n_test)),
                 (model_name, "r2", m["r2"]), (model_name, "rmse", m["rmse"])]
    importances = importance_frame(spark, names, forest)
    ranked = importances.collect()
    if top_importances is not None:
        ranked = ranked[:top_importances]
    rows += [("forest", f"importance_{r['feature']}", r["importance"]) for r in ranked]
    metrics = spark.createDataFrame(rows, METRIC_SCHEMA)
    return ModelComparison(matrix, metrics, importances, preds["linear"], preds["forest"],
                           profiles or {})


def _input_profiles(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {"exam_scores": answer_frequencies(t.exam_scores, ["nt_ger"]),
            "admission_answers": answer_frequencies(t.admission_answers, ["qe_i15"]),
            "study_answers": answer_frequencies(t.study_answers, ["qe_i23"]),
            "perception_answers": answer_frequencies(t.perception_answers, ["qe_i63", "qe_i57"])}


# ---------------------------------------------------------------- jobs

def compare_on_core_matrix(spark: SparkSession, data_dir: str) -> ModelComparison:
    """Both models on the core matrix, with that matrix and the answer profiles of its inputs."""
    profiles = _input_profiles(spark, data_dir)
    for name, profile in profiles.items():
        log.info("most frequent answers in %s: %s", name, profile.take(5))
    matrix = load_core_matrix(spark, data_dir)
    matrix = matrix.with_df(matrix.df.persist(StorageLevel.MEMORY_AND_DISK))
    return compare_models(matrix, profiles=profiles)


def model_comparison_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model against random forest on the core course matrix."""
    return compare_on_core_matrix(spark, data_dir).metrics


def model_comparison_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same comparison on the wide matrix, with the 15 largest importances."""
    matrix = load_wide_matrix(spark, data_dir)
    matrix = matrix.with_df(matrix.df.persist(StorageLevel.MEMORY_AND_DISK))
    return compare_models(matrix, top_importances=15).metrics


def regression_split(spark: SparkSession, data_dir: str, seed: int = 42,
                     test_fraction: float = 0.2) -> DataFrame:
    """Seeded exact train/test assignment of the core-matrix courses."""
    matrix = load_core_matrix(spark, data_dir)
    return exact_split(matrix.df.select(matrix.key), matrix.key, seed, test_fraction)


def course_matrix_counts(spark: SparkSession, data_dir: str,
                         test_fraction: float = 0.2) -> DataFrame:
    """Row counts of the core matrix and of its train and test parts."""
    matrix = load_core_matrix(spark, data_dir)
    n = F.count(F.lit(1))
    n_test = F.ceil(F.lit(test_fraction) * n)
    return matrix.df.agg(n.cast("long").alias("n_courses"),
                         (n - n_test).cast("long").alias("n_train"),
                         n_test.cast("long").alias("n_test"))


def _fitted(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    matrix = load_core_matrix(spark, data_dir)
    data = _design(matrix, 42, 0.2)
    train = data.where(~F.col("is_test"))
    if train.isEmpty():
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    model = fit_linear(train) if which == "linear" else fit_forest(train)
    return _predictions(model, data, matrix.key, matrix.label)


def linear_fit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predictions for the test courses of the core matrix."""
    return _fitted(spark, data_dir, "linear")


def forest_fit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest predictions for the test courses of the core matrix."""
    return _fitted(spark, data_dir, "forest")


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² and RMSE of the linear model's test predictions."""
    return regression_metrics(linear_fit_predictions(spark, data_dir))


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of every core feature, ranked."""
    matrix = load_core_matrix(spark, data_dir)
    data = _design(matrix, 42, 0.2)
    train = data.where(~F.col("is_test"))
    if train.isEmpty():
        return spark.createDataFrame([], IMPORTANCE_SCHEMA)
    return importance_frame(spark, matrix.feature_names(), fit_forest(train))


def top15_importances_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 wide-matrix features with the largest forest importance."""
    matrix = load_wide_matrix(spark, data_dir)
    data = _design(matrix, 42, 0.2)
    train = data.where(~F.col("is_test"))
    if train.isEmpty():
        return spark.createDataFrame([], IMPORTANCE_SCHEMA)
    ranked = importance_frame(spark, matrix.feature_names(), fit_forest(train))
    return ranked.where(F.col("rank") <= 15)


def effort_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS line of course score on course study effort."""
    return trend_line(load_core_matrix(spark, data_dir).df, "qe_i23_ordinal", "nt_ger")


def effort_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% band of the score-on-effort line at 100 grid points."""
    matrix = load_core_matrix(spark, data_dir)
    df = matrix.df.select("co_curso", "qe_i23_ordinal", "nt_ger").persist(
        StorageLevel.MEMORY_AND_DISK)
    return bootstrap_band(df, "co_curso", "qe_i23_ordinal", "nt_ger")
