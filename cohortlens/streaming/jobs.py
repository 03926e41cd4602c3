"""Streaming course means, answer counts and load-day counts.

Each job keeps running aggregates in Spark's checkpointed state store, so a
restarted query resumes from its last committed batch without losing or
double counting rows; results go to an exactly-once batch table (see
``cohortlens.streaming.sink``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.parsing import strip_space
from cohortlens.operators.clean import valid_score
from cohortlens.session import run_dir
from cohortlens.sources.tables import RATING_COLUMNS, check_columns, table_path
from cohortlens.streaming.incremental import run_incremental
from cohortlens.streaming.sink import read_current, run_update_stream, stream_table

KEY = "co_curso"
LATE_FROM = "2022-03-01"


def course_score_sums(exam: DataFrame) -> DataFrame:
    """Running sum and count of valid scores per course (streaming or batch)."""
    v = valid_score("nt_ger")
    return (exam.select(KEY, v.alias("v")).where(F.col("v").isNotNull() & F.col(KEY).isNotNull())
            .groupBy(KEY).agg(F.sum("v").alias("score_sum"), F.count("v").alias("n_scores")))


def answer_code_counts(perception: DataFrame) -> DataFrame:
    """Running count of each trimmed rating answer per question."""
    long = perception.select(*RATING_COLUMNS).unpivot([], RATING_COLUMNS, "question", "code")
    return (long.where(F.col("code").isNotNull())
            .select("question", strip_space("code").alias("code"))
            .groupBy("question", "code").agg(F.count(F.lit(1)).alias("n_rows")))


def load_day_counts(exam: DataFrame) -> DataFrame:
    """Rows and present rows per UTC load day, whatever the session's time zone.

    There is no watermark: rows may arrive in any order and none is dropped,
    and the state is one row per day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    return (exam.groupBy(day.alias("load_day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("tp_pres") == 555).alias("n_present")))


# ---------------------------------------------------------------- runners

def run_course_score_means(spark: SparkSession, folder: str, sink_dir: str, checkpoint_dir: str,
                           file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process what has arrived, then return the current per-course means."""
    src = stream_table(spark, folder, "exam_scores", file_glob, max_files_per_trigger)
    run_update_stream(course_score_sums(src), sink_dir, checkpoint_dir)
    cur = read_current(spark, sink_dir, [KEY], "co_curso long, score_sum double, n_scores long")
    return cur.select(KEY, (F.col("score_sum") / F.col("n_scores")).alias("nt_ger"),
                      F.col("n_scores").cast("long").alias("n_scores"))


def run_answer_counts(spark: SparkSession, folder: str, sink_dir: str, checkpoint_dir: str,
                      file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    src = stream_table(spark, folder, "perception_answers", file_glob, max_files_per_trigger)
    run_update_stream(answer_code_counts(src), sink_dir, checkpoint_dir)
    return read_current(spark, sink_dir, ["question", "code"],
                        "question string, code string, n_rows long")


def run_late_arrivals(spark: SparkSession, folder: str, sink_dir: str, checkpoint_dir: str,
                      file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    src = stream_table(spark, folder, "exam_scores", file_glob, max_files_per_trigger)
    run_update_stream(load_day_counts(src), sink_dir, checkpoint_dir)
    cur = read_current(spark, sink_dir, ["load_day"], "load_day date, n_rows long, n_present long")
    return cur.select("load_day", "n_rows", "n_present",
                      (F.col("load_day") >= F.to_date(F.lit(LATE_FROM))).alias("is_late"))


# ---------------------------------------------------------------- jobs over a data folder

def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return f"{base}/result", f"{base}/checkpoint"


def _source(spark: SparkSession, data_dir: str, table: str) -> str:
    """A stream path of one table, stored as a file or as a folder of part files.

    A stream reads folders or patterns only, so the last letter is a pattern.
    A missing or empty table is an error, not an empty stream.
    """
    check_columns(spark, data_dir, table)
    path = table_path(data_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def streaming_course_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course mean valid score maintained from the exam table read as a stream."""
    sink, cp = _dirs(spark, "streaming_course_score_means")
    return run_course_score_means(spark, _source(spark, data_dir, "exam_scores"), sink, cp)


def streaming_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of each rating answer, from the perception table as a stream."""
    sink, cp = _dirs(spark, "streaming_answer_counts")
    return run_answer_counts(spark, _source(spark, data_dir, "perception_answers"), sink, cp)


def streaming_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam rows per load day from a stream, days after the load window flagged."""
    sink, cp = _dirs(spark, "streaming_late_arrivals")
    return run_late_arrivals(spark, _source(spark, data_dir, "exam_scores"), sink, cp)


def incremental_course_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core course matrix kept current batch by batch of load time."""
    return run_incremental(spark, data_dir, run_dir(spark, "incremental_course_features"))
