"""Reading and checking the respondent tables before analysis.

These jobs profile answers, normalise codes, decode them with the
codebook, count dirty values, find rows whose course is unknown or late,
and keep the latest version of re-sent rows. Every job is one or two
aggregations over pruned scans; wide tables are unpivoted into (column,
value) pairs on the map side so each check is a single expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.parsing import normalize_code, parse_number
from cohortlens.operators.dedup import latest_version
from cohortlens.operators.joins import bounded_broadcast
from cohortlens.session import run_dir
from cohortlens.sources.tables import (RATING_COLUMNS, RESPONDENT_TABLES, SCORE_COLUMNS,
                                       SOCIOECONOMIC_COLUMNS, check_columns, read_table,
                                       select_by_prefix)

KEY = "co_curso"

# Code lists of the coded answers.
RATING_CODES = ["1", "2", "3", "4", "5", "6", "7", "8"]
ADMISSION_CODES = ["A", "B", "C", "D", "E", "F"]
LETTER_CODES = ["A", "B", "C", "D", "E"]

CODED_COLUMNS = {
    "exam_scores": {c: LETTER_CODES for c in SOCIOECONOMIC_COLUMNS},
    "perception_answers": {c: RATING_CODES for c in RATING_COLUMNS},
    "admission_answers": {"qe_i15": ADMISSION_CODES},
    "study_answers": {"qe_i23": LETTER_CODES},
}
NUMBER_COLUMNS = {"exam_scores": SCORE_COLUMNS}

ANSWER_COLUMNS = {"perception_answers": RATING_COLUMNS, "admission_answers": ["qe_i15"],
                  "study_answers": ["qe_i23"]}


def _long(df: DataFrame, ids: list[str], columns: list[str], name: str = "column_name",
          value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (name, value) pairs beside ``ids``."""
    return df.select(*ids, *[F.col(c).cast("string") for c in columns]).unpivot(
        ids, columns, name, value)


def answer_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct whole answer rows (raw values) with their counts, most frequent first.

    Rows with a NULL in any listed column are left out. With several columns
    ``value`` is the JSON array of the row's values.
    """
    complete = df.dropna(how="any", subset=columns)
    value = F.col(columns[0]) if len(columns) == 1 else F.to_json(F.array(*columns))
    return (complete.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("n_rows"), "value"))


# ---------------------------------------------------------------- jobs

def answer_profile(spark: SparkSession, data_dir: str, table: str = "admission_answers",
                   columns: list[str] | None = None) -> DataFrame:
    """Frequencies of distinct raw answers of one table, most frequent first."""
    return answer_frequencies(read_table(spark, data_dir, table), columns or ["qe_i15"])


def normalized_answer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission and study codes trimmed and upper-cased, with row counts."""
    parts = []
    for table, column in [("admission_answers", "qe_i15"), ("study_answers", "qe_i23")]:
        df = read_table(spark, data_dir, table)
        parts.append(df.where(F.col(column).isNotNull())
                     .select(F.lit(table).alias("table_name"), normalize_code(column).alias("code")))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "code")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def codebook_answer_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each normalised answer with its codebook label.

    The codebook is broadcast to the counts once a bounded count shows it is
    small; a larger codebook is joined with a shuffle instead.
    """
    parts = []
    for table, columns in ANSWER_COLUMNS.items():
        df = read_table(spark, data_dir, table)
        long = _long(df, [], columns, "question", "value").where(F.col("value").isNotNull())
        parts.append(long.select(F.upper("question").alias("question"),
                                 normalize_code("value").alias("code")))
    counts = (reduce(DataFrame.unionByName, parts).groupBy("question", "code")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    book = read_table(spark, data_dir, "answer_codebook").select(
        "question", "code", "label", "off_scale").dropDuplicates(["question", "code"])
    return (counts.join(bounded_broadcast(book), ["question", "code"], "left")
            .select("question", "code", "label", "off_scale", "n_rows"))


def dirty_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answer and score column: NULL, clean, dirty and still-dirty counts.

    Raw values are first counted per (column, value) with a map-side combined
    hash aggregation; only those distinct values, whose number is bounded by
    the code lists and their dirty variants rather than by the row count, are
    parsed and looked up in the code lists before the counts are summed per
    column. The code lists form a small table of fixed size, so it is
    broadcast.
    """
    parts = []
    for table in RESPONDENT_TABLES:
        coded = CODED_COLUMNS.get(table, {})
        numbers = NUMBER_COLUMNS.get(table, [])
        columns = numbers + list(coded)
        df = read_table(spark, data_dir, table)
        values = (_long(df, [], columns).groupBy("column_name", "value")
                  .agg(F.count(F.lit(1)).alias("n")))
        listed = spark.createDataFrame(
            [(c, code) for c, codes in coded.items() for code in codes],
            "column_name string, code string")
        raw_hit = listed.select("column_name", F.col("code").alias("value"),
                                F.lit(True).alias("raw_listed"))
        norm_hit = listed.select("column_name", F.col("code").alias("norm"),
                                 F.lit(True).alias("norm_listed"))
        looked_up = (values.withColumn("norm", normalize_code("value"))
                     .join(F.broadcast(raw_hit), ["column_name", "value"], "left")
                     .join(F.broadcast(norm_hit), ["column_name", "norm"], "left"))
        v = F.col("value")
        is_number = F.col("column_name").isin(numbers) if numbers else F.lit(False)
        parses = parse_number(v).isNotNull()
        clean = F.when(is_number, parses).otherwise(F.coalesce("raw_listed", F.lit(False)))
        clean_after = F.when(is_number, parses).otherwise(F.coalesce("norm_listed", F.lit(False)))

        def total(cond: Column) -> Column:
            return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

        parts.append(looked_up.groupBy("column_name").agg(
            total(v.isNull()).alias("n_null"),
            total(v.isNotNull() & clean).alias("n_clean"),
            total(v.isNotNull() & ~clean).alias("n_dirty"),
            total(v.isNotNull() & ~clean_after).alias("n_dirty_after_normalising"),
        ).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def sentinel_rate_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating question: numeric answers and the share that are codes 6, 7 or 8.

    Raw answers are counted per (question, value) first, so the number
    pattern runs once per distinct value instead of once per answer.
    """
    df = read_table(spark, data_dir, "perception_answers")
    values = (_long(df, [], RATING_COLUMNS, "question", "value")
              .groupBy("question", "value").agg(F.count(F.lit(1)).alias("n")))
    p = parse_number("value")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    out = values.groupBy("question").agg(
        total(p.isNotNull()).alias("n_answers"), total(p == 6).alias("n_6"),
        total(p == 7).alias("n_7"), total(p == 8).alias("n_8"))
    share = F.when(F.col("n_answers") > 0,
                   (F.col("n_6") + F.col("n_7") + F.col("n_8")) / F.col("n_answers"))
    return out.withColumn("off_scale_share", share.cast("double"))


def _course_counts(df: DataFrame) -> DataFrame:
    return df.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def orphan_course_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table and course code that the course catalog lacks.

    Rows are counted per course first, so the anti join sees one row per
    course and table rather than every respondent.
    """
    catalog = read_table(spark, data_dir, "course_catalog").select(KEY)
    parts = [_course_counts(read_table(spark, data_dir, t).select(KEY))
             .select(F.lit(t).alias("table_name"), KEY, "n_rows") for t in RESPONDENT_TABLES]
    orphans = reduce(DataFrame.unionByName, parts).join(catalog, KEY, "left_anti")
    return orphans.select("table_name", KEY, "n_rows")


def course_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses in some respondent tables but not all, with catalog membership.

    One union of per-table course sets and one aggregation; no joins.
    """
    flags = {"exam_scores": "in_exam_scores", "perception_answers": "in_perception",
             "admission_answers": "in_admission", "study_answers": "in_study",
             "course_catalog": "in_catalog"}
    parts = [read_table(spark, data_dir, t).select(KEY).where(F.col(KEY).isNotNull()).distinct()
             .select(KEY, F.lit(t).alias("t")) for t in flags]
    tagged = reduce(DataFrame.unionByName, parts)
    present = tagged.groupBy(KEY).agg(*[F.max(F.col("t") == t).alias(f) for t, f in flags.items()])
    respondent = [flags[t] for t in RESPONDENT_TABLES]
    some = reduce(lambda a, b: a | b, [F.col(c) for c in respondent])
    every = reduce(lambda a, b: a & b, [F.col(c) for c in respondent])
    return present.where(some & ~every).select(KEY, *respondent, "in_catalog")


def late_row_report(spark: SparkSession, data_dir: str,
                    cutoff: str = "2022-03-01 00:00:00") -> DataFrame:
    """Rows per table loaded at or after ``cutoff`` (UTC)."""
    parts = []
    cut = F.lit(f"{cutoff} UTC").cast("timestamp")
    for t in RESPONDENT_TABLES:
        df = read_table(spark, data_dir, t).select(KEY, "loaded_at")
        late = F.col("loaded_at") >= cut
        parts.append(df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
            F.count_distinct(F.when(late, F.col(KEY))).alias("n_courses_late"),
            F.max("loaded_at").alias("last_loaded_at")).select(F.lit(t).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def deduplicated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exam row per respondent: the most recently loaded version."""
    df = read_table(spark, data_dir, "exam_scores").select(
        "resp_id", KEY, "tp_pres", "nt_ger", "loaded_at")
    return latest_version(df, "resp_id", "loaded_at")


def strict_cast(column: str, to: str) -> Column:
    """``column`` cast to ``to``; a non-NULL value that does not cast raises an error."""
    tried = F.col(column).try_cast(to)
    bad = F.col(column).isNotNull() & tried.isNull()
    message = F.concat(F.lit(f"cannot cast {column} value '"),
                       F.col(column).cast("string"), F.lit(f"' to {to}"))
    return F.when(bad, F.raise_error(message).cast(to)).otherwise(tried)


def typed_scan(spark: SparkSession, data_dir: str, types: dict[str, str] | None = None,
               table: str = "exam_scores") -> DataFrame:
    """A table with named columns cast strictly; names it lacks are ignored.

    A non-NULL value that does not cast cleanly fails the job instead of
    turning into NULL, whatever the session's ANSI setting and whichever
    columns are used later: every row passes a filter that raises an error
    naming the column and the value. All other columns stay as they are.
    """
    types = types or {KEY: "string", "tp_pres": "string", "nu_ano": "bigint", "qe_i15": "double"}
    df = read_table(spark, data_dir, table)
    casts = {c: t for c, t in types.items() if c in df.columns}
    for column, to in casts.items():
        cast = strict_cast(column, to)
        df = df.where(F.col(column).isNull() | cast.isNotNull())
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in casts.items()})


def select_rating_columns(spark: SparkSession, data_dir: str, prefix: str = "qe_i") -> DataFrame:
    """The course key and every column starting with ``prefix``, in table order."""
    return select_by_prefix(read_table(spark, data_dir, "perception_answers"), KEY, prefix)


def equality_filter(filters: dict[str, object]) -> Column:
    """AND of ``column = value``; NULL never equals, an empty dict keeps all."""
    conds = [F.col(c) == F.lit(v) for c, v in filters.items()]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def scan_columns_filtered(spark: SparkSession, data_dir: str, table: str = "exam_scores",
                          columns: list[str] | None = None,
                          filters: dict[str, object] | None = None,
                          limit: int | None = None,
                          order_by: list[str] | None = None) -> DataFrame:
    """Chosen columns of rows matching every equality filter, at most ``limit``.

    ``limit`` None or 0 means all rows and a negative limit gives none; the
    filters reach the Parquet scan. ``order_by`` makes a limited result
    repeatable.
    """
    df = read_table(spark, data_dir, table)
    missing = [c for c in (columns or []) if c not in df.columns]
    if missing:
        raise ValueError(f"{table} has no columns {missing}")
    out = df.where(equality_filter(filters or {}))
    out = out.select(*columns) if columns else out
    if limit is None or limit == 0:
        return out
    if limit < 0:
        return out.limit(0)
    return (out.orderBy(*order_by) if order_by else out).limit(limit)


def scores_of_one_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw overall scores of course 5000021."""
    return scan_columns_filtered(spark, data_dir, columns=[KEY, "nt_ger"], filters={KEY: 5000021})


def respondent_rows_reasons(table: str, df: DataFrame) -> Column:
    """Array of the reasons a respondent row breaks the schema or code lists."""
    coded = CODED_COLUMNS.get(table, {})
    bad_codes = [F.col(c).isNotNull() & ~normalize_code(c).isin(codes) for c, codes in coded.items()]
    bad_scores = [F.col(c).isNotNull() & parse_number(c).isNull()
                  for c in NUMBER_COLUMNS.get(table, [])]
    return F.filter(F.array(
        F.when(F.col("resp_id").isNull(), F.lit("null_resp_id")),
        F.when(F.col(KEY).isNull(), F.lit("null_course")),
        F.when(_any(bad_codes), F.lit("bad_code")),
        F.when(_any(bad_scores), F.lit("bad_score"))), lambda x: x.isNotNull())


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def ingest_respondent_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate the four respondent tables and split off rows that break the rules.

    Each table is read with its declared schema (a missing column fails the
    job). Good rows are written unchanged to ``<out_dir>/good/<table>``; bad
    rows go to ``<out_dir>/quarantine/<table>`` with ``table_name`` and their
    ``reasons``. The returned counts are read from the written tables, so
    they describe exactly what was stored.
    """
    for table in RESPONDENT_TABLES:
        check_columns(spark, data_dir, table)
        df = read_table(spark, data_dir, table)
        tagged = df.withColumn("_reasons", respondent_rows_reasons(table, df)) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        tagged.where(F.size("_reasons") == 0).drop("_reasons") \
            .write.mode("overwrite").parquet(f"{out_dir}/good/{table}")
        tagged.where(F.size("_reasons") > 0) \
            .select(F.lit(table).alias("table_name"), *df.columns, F.col("_reasons").alias("reasons")) \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{table}")
        tagged.unpersist()
    parts = []
    for table in RESPONDENT_TABLES:
        good = spark.read.parquet(f"{out_dir}/good/{table}").agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(good.select(F.lit(table).alias("table_name"), F.lit("good").alias("reason"),
                                 "n_rows"))
        bad = spark.read.parquet(f"{out_dir}/quarantine/{table}")
        parts.append(bad.select("table_name", F.explode("reasons").alias("reason"))
                     .groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, parts)


def respondent_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per table and reason after validating the respondent tables."""
    return ingest_respondent_tables(spark, data_dir, run_dir(spark, "respondent_table_ingest"))
