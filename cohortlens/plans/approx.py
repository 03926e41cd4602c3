"""Approximate summaries with bounded error, each a single mergeable aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.clean import valid_score
from cohortlens.operators.frequent import frequent_values
from cohortlens.plans.features import Tables
from cohortlens.sources.tables import RATING_COLUMNS

KEY = "co_curso"
PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_score_quantiles(spark: SparkSession, data_dir: str,
                           probabilities: list[float] | None = None,
                           accuracy: int = 10000) -> DataFrame:
    """Quantiles of valid scores per course from a mergeable quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per course that is
    merged across tasks, with relative rank error about 1 / ``accuracy``;
    every returned value is one of the course's scores.
    """
    probabilities = probabilities or PROBABILITIES
    df = (Tables(spark, data_dir).exam_scores.select(KEY, valid_score("nt_ger").alias("v"))
          .where(F.col("v").isNotNull() & F.col(KEY).isNotNull()))
    qs = df.groupBy(KEY).agg(F.percentile_approx("v", probabilities, accuracy).alias("q"))
    ps = F.array(*[F.lit(p) for p in probabilities])
    return qs.select(KEY, F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("q"))).alias("z")) \
        .select(KEY, F.col("z.p").cast("double").alias("p"), F.col("z.q").cast("double").alias("q"))


def approx_respondents_per_course(spark: SparkSession, data_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct respondents per course (HyperLogLog++), capped by the row count."""
    df = Tables(spark, data_dir).exam_scores.select(KEY, "resp_id").where(F.col(KEY).isNotNull())
    out = df.groupBy(KEY).agg(F.approx_count_distinct("resp_id", rsd).alias("est"),
                              F.count(F.lit(1)).alias("n_rows"))
    return out.select(KEY, F.least("est", "n_rows").cast("long").alias("n_respondents"))


def approx_frequent_answers(spark: SparkSession, data_dir: str, threshold: float = 0.05,
                            error: float = 0.005) -> DataFrame:
    """(question, raw code) items given by at least ``threshold`` of the rows.

    No such item is lost. Estimates are at most ``error`` below the true share, so an
    item may be returned whose share is up to ``error`` below the threshold. Memory
    doesn't grow with the number of different answers.
    """
    df = Tables(spark, data_dir).perception_answers.select(*RATING_COLUMNS)
    n = F.lit(max(df.count(), 1))
    return (frequent_values(df, RATING_COLUMNS, error).where(F.col("at_most") / n >= F.lit(threshold))
            .select(F.col("column").alias("question"), F.col("value").alias("code"),
                    (F.col("at_least") / n).alias("share_estimate")))
