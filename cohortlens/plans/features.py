"""Per-course feature matrices built from the respondent tables.

Respondent tables meet only after each is aggregated to the course: joining
raw rows on the course code would multiply them. Every aggregate below is a
single hash aggregation (partial on the map side, final after one shuffle by
course), so a course that holds a large share of all respondents costs no
more than any other.

Three presets differ on purpose:

* core: valid scores (above 0), two rating means over rows free of
  off-scale codes 6/7/8, normalised admission shares, study effort 1-5;
* wide: as core, plus socio-economic shares over all exam rows and every
  rating mean (a row is dropped when any rating is off-scale), with the
  gaps filled with 0;
* segmentation: mean score with zeros counted, raw shares of the
  infrastructure rating and of the admission route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.parsing import normalize_code, ordinal_code, parse_number
from cohortlens.operators.clean import (OFF_SCALE_CODES, keep_valid_scores, no_off_scale,
                                        parse_ratings, sentinel_free)
from cohortlens.operators.matrix import CourseMatrix, MapFeature, fill_zero, join_all
from cohortlens.operators.shares import discover_domain, share_map
from cohortlens.sources.tables import (RATING_COLUMNS, SOCIOECONOMIC_COLUMNS, read_table)

KEY = "co_curso"


# ---------------------------------------------------------------- building blocks

def valid_scores(exam: DataFrame) -> DataFrame:
    """co_curso and the parsed score, for scores present and above 0."""
    return keep_valid_scores(exam.select(KEY, "nt_ger"), "nt_ger")


def course_score_means(exam: DataFrame) -> DataFrame:
    """Mean valid score and number of valid scores per course."""
    return (valid_scores(exam).where(F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.avg("nt_ger").alias("nt_ger"),
                              F.count("nt_ger").alias("n_scores")))


def sentinel_free_ratings(perception: DataFrame, columns: list[str] | None = None,
                          codes: tuple[int, ...] = OFF_SCALE_CODES) -> DataFrame:
    """co_curso and parsed ratings, rows holding an off-scale code dropped."""
    columns = columns or RATING_COLUMNS
    return sentinel_free(perception.select(KEY, *columns), columns, codes)


def course_rating_means(perception: DataFrame, columns: list[str] | None = None,
                        codes: tuple[int, ...] = OFF_SCALE_CODES) -> DataFrame:
    """Per course, the mean of each rating over its own numeric answers."""
    columns = columns or RATING_COLUMNS
    kept = sentinel_free_ratings(perception, columns, codes).where(F.col(KEY).isNotNull())
    return kept.groupBy(KEY).agg(*[F.avg(c).alias(c) for c in columns])


def admission_shares(admission: DataFrame, normalise: bool = True,
                     column: str = "qe_i15") -> tuple[DataFrame, MapFeature]:
    """Per course, share of answering rows in each admission route."""
    answered = admission.select(KEY, column).where(F.col(column).isNotNull())
    value = normalize_code(column) if normalise else F.col(column)
    answered = answered.select(KEY, value.alias("v"))
    domain = discover_domain(answered, F.col("v"))
    df = (answered.where(F.col(KEY).isNotNull()).groupBy(KEY)
          .agg(share_map(F.col("v"), domain, among_answered=True).alias(f"{column}_shares")))
    return df, MapFeature(f"{column}_shares", column, domain)


def raw_shares(df: DataFrame, column: str) -> tuple[DataFrame, MapFeature]:
    """Per course, shares of each raw non-NULL value among answering rows."""
    answered = df.select(KEY, column).where(F.col(column).isNotNull())
    domain = discover_domain(answered, F.col(column))
    out = (answered.where(F.col(KEY).isNotNull()).groupBy(KEY)
           .agg(share_map(F.col(column), domain, among_answered=True).alias(f"{column}_shares")))
    return out, MapFeature(f"{column}_shares", column, domain)


def socioeconomic_shares(exam: DataFrame, items: list[str] | None = None
                         ) -> tuple[DataFrame, dict[str, MapFeature]]:
    """Per course, share of all exam rows giving each raw answer to each item.

    Missing answers stay in the denominator, so an item's shares can sum to
    less than 1. Categories are the raw values seen anywhere in the table.
    """
    items = [c for c in (items or SOCIOECONOMIC_COLUMNS) if c in exam.columns]
    rows = exam.select(KEY, *items)
    if not items:
        return rows.where(F.col(KEY).isNotNull()).select(KEY).distinct(), {}
    domains = _domains_of(rows, items)
    aggs = [share_map(F.col(c), domains[c], among_answered=False).alias(f"{c}_shares")
            for c in items]
    df = rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)
    return df, {f"{c}_shares": MapFeature(f"{c}_shares", c, domains[c]) for c in items}


def _domains_of(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-NULL values of several columns in one job."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])).alias("x"))
    pairs = (stacked.select("x.c", "x.v").where(F.col("v").isNotNull()).distinct())
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in pairs.collect():
        out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def study_effort(study: DataFrame, column: str = "qe_i23") -> DataFrame:
    """Per course, mean study effort (A..E as 1..5) and its answer count."""
    coded = study.select(KEY, ordinal_code(column).alias("o")).where(F.col("o").isNotNull())
    return (coded.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.avg("o").alias(f"{column}_ordinal"), F.count("o").alias("n_answers")))


# ---------------------------------------------------------------- matrices

def core_matrix(exam: DataFrame, perception: DataFrame, admission: DataFrame,
                study: DataFrame) -> CourseMatrix:
    """Score, two ratings, admission shares and study effort per course."""
    scores = course_score_means(exam).select(KEY, "nt_ger")
    pair = ["qe_i63", "qe_i57"]
    ratings = (parse_ratings(perception.select(KEY, *pair), pair)
               .where(F.col("qe_i63").isNotNull() & F.col("qe_i57").isNotNull()
                      & no_off_scale(pair) & F.col(KEY).isNotNull())
               .groupBy(KEY).agg(*[F.avg(c).alias(c) for c in pair]))
    adm, adm_feature = admission_shares(admission)
    effort = study_effort(study).select(KEY, "qe_i23_ordinal")
    df = join_all([scores, ratings, adm, effort], KEY)
    return CourseMatrix(df, KEY, "nt_ger", {adm_feature.column: adm_feature})


def wide_matrix(exam: DataFrame, perception: DataFrame, admission: DataFrame,
                study: DataFrame, fill: bool = True) -> CourseMatrix:
    """Core features plus socio-economic shares and every rating mean."""
    scores = course_score_means(exam).select(KEY, "nt_ger")
    socio, socio_features = socioeconomic_shares(exam)
    ratings_cols = [c for c in perception.columns if c.startswith("qe_i")]
    ratings = course_rating_means(perception, ratings_cols)
    adm, adm_feature = admission_shares(admission)
    effort = study_effort(study).select(KEY, "qe_i23_ordinal")
    df = scores.join(socio, KEY, "left")
    df = join_all([df, ratings, adm, effort], KEY)
    maps = dict(socio_features)
    maps[adm_feature.column] = adm_feature
    matrix = CourseMatrix(df, KEY, "nt_ger", maps)
    return fill_zero(matrix) if fill else matrix


def segmentation_matrix(exam: DataFrame, perception: DataFrame,
                        admission: DataFrame) -> CourseMatrix:
    """Mean score (zeros counted) and raw rating and admission shares."""
    scores = (exam.select(KEY, parse_number("nt_ger").alias("nt_ger"))
              .where(F.col("nt_ger").isNotNull() & F.col(KEY).isNotNull())
              .groupBy(KEY).agg(F.avg("nt_ger").alias("nt_ger")))
    infra, infra_feature = raw_shares(perception, "qe_i63")
    adm, adm_feature = raw_shares(admission, "qe_i15")
    df = join_all([scores, infra, adm], KEY)
    return CourseMatrix(df, KEY, "nt_ger", {infra_feature.column: infra_feature,
                                            adm_feature.column: adm_feature})


# ---------------------------------------------------------------- jobs

class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def load_core_matrix(spark: SparkSession, data_dir: str) -> CourseMatrix:
    t = Tables(spark, data_dir)
    return core_matrix(t.exam_scores, t.perception_answers, t.admission_answers,
                       t.study_answers)


def load_wide_matrix(spark: SparkSession, data_dir: str, fill: bool = True) -> CourseMatrix:
    t = Tables(spark, data_dir)
    return wide_matrix(t.exam_scores, t.perception_answers, t.admission_answers,
                       t.study_answers, fill=fill)


def load_segmentation_matrix(spark: SparkSession, data_dir: str) -> CourseMatrix:
    t = Tables(spark, data_dir)
    return segmentation_matrix(t.exam_scores, t.perception_answers, t.admission_answers)


def course_features_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-course regression matrix (score, two ratings, admission, effort)."""
    return load_core_matrix(spark, data_dir).df


def course_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide per-course matrix with socio-economic shares and all ratings."""
    return load_wide_matrix(spark, data_dir).df


def segmentation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-course segmentation matrix."""
    return load_segmentation_matrix(spark, data_dir).df


def valid_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondent scores that parse to a number above zero."""
    return valid_scores(Tables(spark, data_dir).exam_scores)


def course_score_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid score and count of valid scores per course."""
    return course_score_means(Tables(spark, data_dir).exam_scores)


def sentinel_free_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perception rows without off-scale codes, ratings as numbers."""
    return sentinel_free_ratings(Tables(spark, data_dir).perception_answers)


def course_rating_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-course mean of every rating after dropping off-scale rows."""
    return course_rating_means(Tables(spark, data_dir).perception_answers)


def admission_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-course shares of normalised admission routes."""
    return admission_shares(Tables(spark, data_dir).admission_answers)[0]


def socioeconomic_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-course shares of every raw socio-economic answer."""
    return socioeconomic_shares(Tables(spark, data_dir).exam_scores)[0]


def study_effort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-course mean study effort on a 1-5 scale."""
    return study_effort(Tables(spark, data_dir).study_answers)
