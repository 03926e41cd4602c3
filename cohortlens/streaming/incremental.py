"""Keeping the core course matrix current as respondent rows load.

Rows are applied in batches of whole days of load time. Each batch is reduced to
per-course sufficient statistics (sums and counts of valid scores, of the two
sentinel-free ratings and of study effort; counts per admission code), which
add up exactly. One pass over the load times finds the batches of a run, and one
pass over the tables reduces all of them, so a longer backlog is not read more
often; what each batch adds is kept in ``batches/<id>``. Each batch writes a new
version under one folder:

* ``stats/<id>``: the previous statistics plus the batch;
* ``matrix/<id>``: untouched courses carried over, changed courses recomputed
  (all courses when a new admission code appears, since every share map gains
  a key), courses no longer in all four sources dropped;
* ``progress``: one record per version, written last, with the last load time
  applied and the number of rows up to it.

A run continues after the last load time applied, so rows that load later in
the same month are picked up, and a batch interrupted before its record is
repeated. Should rows have appeared at or before that time since, the
statistics are built anew from the whole tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.parsing import normalize_code, ordinal_code, parse_number
from cohortlens.operators.clean import no_off_scale, valid_score
from cohortlens.operators.joins import bounded_broadcast
from cohortlens.operators.shares import discover_domain, zero_map
from cohortlens.sources.tables import read_table

KEY = "co_curso"
STATS_SCHEMA = "co_curso long, metric string, key string, s double, n long"
MARKER_SCHEMA = "version int, id string, upto long, n_rows long, domain array<string>"
TABLES = ["exam_scores", "perception_answers", "admission_answers", "study_answers"]
DAY_MICROS = 86_400_000_000
MATRIX_SCHEMA = ("co_curso long, nt_ger double, qe_i63 double, qe_i57 double, "
                 "qe_i15_shares map<string,double>, qe_i23_ordinal double")


def contributions(exam: DataFrame, perception: DataFrame, admission: DataFrame,
                  study: DataFrame) -> DataFrame:
    """Per (batch, course, metric, key): sum and count contributed by the given rows."""
    def rows(df, metric, value, key=F.lit(""), cond=F.lit(True)):
        return (df.where(cond & F.col(KEY).isNotNull())
                .select("batch", KEY, metric.alias("metric"), key.alias("key"),
                        value.cast("double").alias("v")).where(F.col("v").isNotNull()))
    pair = ["qe_i63", "qe_i57"]
    parsed = perception.select("batch", KEY, *[parse_number(c).alias(c) for c in pair])
    ok = F.col("qe_i63").isNotNull() & F.col("qe_i57").isNotNull() & no_off_scale(pair)
    ratings = parsed.where(ok).unpivot(["batch", KEY], pair, "question", "rating")
    parts = [
        rows(exam, F.lit("score"), valid_score("nt_ger")),
        rows(ratings, F.col("question"), F.col("rating")),
        rows(admission, F.lit("qe_i15"), F.lit(1.0), key=normalize_code("qe_i15"),
             cond=F.col("qe_i15").isNotNull()),
        rows(study, F.lit("qe_i23"), ordinal_code("qe_i23")),
    ]
    return (reduce(DataFrame.unionByName, parts).groupBy("batch", KEY, "metric", "key")
            .agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n")))


def matrix_from_stats(stats: DataFrame, domain: list[str]) -> DataFrame:
    """Core-matrix rows of the courses in ``stats`` that have all four measures."""
    m = F.col("metric")

    def mean(metric):
        return F.sum(F.when(m == metric, F.col("s"))) / F.sum(F.when(m == metric, F.col("n")))

    adm_total = F.sum(F.when(m == "qe_i15", F.col("s")))
    shares = [F.coalesce(F.sum(F.when((m == "qe_i15") & (F.col("key") == v), F.col("s"))),
                         F.lit(0.0)) / adm_total for v in domain]
    share_map = (F.map_from_arrays(F.array(*[F.lit(v) for v in domain]), F.array(*shares))
                 if domain else zero_map(domain))
    per = stats.groupBy(KEY).agg(
        mean("score").alias("nt_ger"), mean("qe_i63").alias("qe_i63"),
        mean("qe_i57").alias("qe_i57"), share_map.alias("qe_i15_shares"),
        mean("qe_i23").alias("qe_i23_ordinal"), adm_total.alias("_adm"))
    complete = (F.col("nt_ger").isNotNull() & F.col("qe_i63").isNotNull()
                & F.col("_adm").isNotNull() & F.col("qe_i23_ordinal").isNotNull())
    return per.where(complete).drop("_adm")


def _loaded(df: DataFrame, after: int | None, upto: int | None = None) -> DataFrame:
    """Rows loaded after one time and up to another, both in microseconds since 1970."""
    if after is not None:
        df = df.where(F.col("loaded_at") > F.timestamp_micros(F.lit(after)))
    if upto is not None:
        df = df.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(upto)))
    return df


def rows_by_day(times: DataFrame, upto: int | None) -> list[Row]:
    """Number of rows and last load time per UTC day, rows up to ``upto`` (applied) apart from later ones."""
    micros = F.unix_micros("loaded_at")
    applied = F.lit(False) if upto is None else micros <= upto
    return (times.where(F.col("loaded_at").isNotNull())
            .groupBy(F.floor(micros / DAY_MICROS).alias("day"), applied.alias("applied"))
            .agg(F.max(micros).alias("last"), F.count(F.lit(1)).alias("n_rows")).collect())


def split_batches(loads: list[Row], days: int) -> list[tuple[int, int]]:
    """(last load time, number of rows) of each batch: a day with loads and those less than ``days`` days after it."""
    batches, start = [], None
    for r in sorted(loads, key=lambda r: r["last"]):
        if start is None or r["day"] >= start + days:
            start = r["day"]
            batches.append((r["last"], r["n_rows"]))
        else:
            batches[-1] = (r["last"], batches[-1][1] + r["n_rows"])
    return batches


class IncrementalCoreMatrix:
    """A stored core matrix under ``store_dir``, advanced one batch of load times at a time."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store = store_dir.rstrip("/")

    def last(self) -> dict | None:
        """The record of the newest committed version."""
        try:
            row = (self.spark.read.schema(MARKER_SCHEMA).json(f"{self.store}/progress")
                   .orderBy(F.desc("version")).first())
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return row.asDict() if row else None

    def current(self) -> DataFrame:
        last = self.last()
        if not last:
            return self.spark.createDataFrame([], MATRIX_SCHEMA)
        return self.spark.read.schema(MATRIX_SCHEMA).parquet(f"{self.store}/matrix/{last['id']}")

    def save_batches(self, deltas: DataFrame) -> DataFrame:
        """Store the statistics of several batches, so that merging one reads its own part only."""
        path = f"{self.store}/batches/{uuid.uuid4().hex}"
        deltas.write.partitionBy("batch").parquet(path)
        return self.spark.read.schema(f"{STATS_SCHEMA}, batch int").parquet(path)

    def apply(self, delta: DataFrame, n_rows: int, upto: int, base: dict | None) -> dict:
        """Merge the statistics of a batch into version ``base`` (None: into nothing) and commit."""
        read = self.spark.read
        newest, new = self.last(), uuid.uuid4().hex
        stats = delta
        if base:
            old = read.schema(STATS_SCHEMA).parquet(f"{self.store}/stats/{base['id']}")
            stats = (old.unionByName(delta).groupBy(KEY, "metric", "key")
                     .agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
        stats.write.parquet(f"{self.store}/stats/{new}")
        stats = read.schema(STATS_SCHEMA).parquet(f"{self.store}/stats/{new}")
        domain = discover_domain(stats.where(F.col("metric") == "qe_i15"), F.col("key"))
        if base and domain == base["domain"]:
            changed = bounded_broadcast(delta.select(KEY).distinct())
            fresh = matrix_from_stats(stats.join(changed, KEY, "left_semi"), domain)
            kept = (read.schema(MATRIX_SCHEMA).parquet(f"{self.store}/matrix/{base['id']}")
                    .join(changed, KEY, "left_anti"))
            matrix = kept.unionByName(fresh)
        else:
            matrix = matrix_from_stats(stats, domain)
        matrix.write.parquet(f"{self.store}/matrix/{new}")
        marker = {"version": newest["version"] + 1 if newest else 0, "id": new, "upto": upto,
                  "n_rows": n_rows + (base["n_rows"] if base else 0), "domain": domain}
        (self.spark.createDataFrame([marker], MARKER_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.store}/progress"))
        return marker


def run_incremental(spark: SparkSession, data_dir: str, store_dir: str, days: int = 30,
                    max_batches: int | None = None) -> DataFrame:
    """Apply the rows not yet applied, ``days`` of load time at once, and return the matrix."""
    store = IncrementalCoreMatrix(spark, store_dir)
    tables = [read_table(spark, data_dir, t) for t in TABLES]
    times = reduce(DataFrame.unionByName, [t.select("loaded_at") for t in tables])
    base = store.last()
    loads = rows_by_day(times, base["upto"] if base else None)
    if base and sum(r["n_rows"] for r in loads if r["applied"]) != base["n_rows"]:
        base = None
    batches = split_batches([r for r in loads if not (base and r["applied"])], days)[:max_batches]
    if batches:
        after, upto = base["upto"] if base else None, batches[-1][0]
        ends = [F.timestamp_micros(F.lit(end)) for end, _ in batches[:-1]]
        batch = sum([(F.col("loaded_at") > end).cast("int") for end in ends], F.lit(0))
        pending = [_loaded(t, after, upto).withColumn("batch", batch) for t in tables]
        deltas = store.save_batches(contributions(*pending))
        for i, (end, n_rows) in enumerate(batches):
            base = store.apply(deltas.where(F.col("batch") == i).drop("batch"), n_rows, end, base)
    return store.current()
