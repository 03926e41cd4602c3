"""Streaming aggregates resume after a stop without loss or double counting."""

import shutil

from pyspark.sql import functions as F

from cohortlens.plans.features import course_features_core, course_score_means
from cohortlens.sources.tables import SCHEMAS, read_table
from cohortlens.streaming import incremental, jobs
from cohortlens.streaming.incremental import TABLES, run_incremental


def _chunks(spark, mid_dir, folder, parts):
    exam = read_table(spark, mid_dir, "exam_scores")
    days = exam.withColumn("_d", F.dayofyear("loaded_at") % parts)
    for i in range(parts):
        days.where(F.col("_d") == i).drop("_d").write.parquet(f"{folder}/part{i}")


def test_score_means_resume(spark, mid_dir, tmp_path):
    staged = str(tmp_path / "staged")
    _chunks(spark, mid_dir, staged, 3)
    src = str(tmp_path / "src")
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    for i in range(2):
        shutil.copytree(f"{staged}/part{i}", f"{src}/part{i}")
    jobs.run_course_score_means(spark, f"{src}/*", sink, cp, max_files_per_trigger=1).count()
    shutil.copytree(f"{staged}/part2", f"{src}/part2")
    # a second run reuses the checkpoint and sees only the new files
    got = jobs.run_course_score_means(spark, f"{src}/*", sink, cp, max_files_per_trigger=1)
    want = course_score_means(read_table(spark, mid_dir, "exam_scores"))
    g = {r["co_curso"]: (round(r["nt_ger"], 9), r["n_scores"]) for r in got.collect()}
    w = {r["co_curso"]: (round(r["nt_ger"], 9), r["n_scores"]) for r in want.collect()}
    assert g == w


def test_answer_counts_and_late_days(spark, mid_dir, tmp_path):
    counts = jobs.run_answer_counts(spark, mid_dir, str(tmp_path / "s1"), str(tmp_path / "c1"),
                                    file_glob="perception_answers.parquet")
    per_q = {r["question"]: r["n"] for r in counts.groupBy("question").agg(F.sum("n_rows").alias("n")).collect()}
    perception = read_table(spark, mid_dir, "perception_answers")
    assert per_q["qe_i57"] == perception.where(F.col("qe_i57").isNotNull()).count()
    days = jobs.run_late_arrivals(spark, mid_dir, str(tmp_path / "s2"), str(tmp_path / "c2"),
                                  file_glob="exam_scores.parquet")
    exam = read_table(spark, mid_dir, "exam_scores")
    want = {r["d"]: r["n"] for r in exam.groupBy(F.to_date("loaded_at").alias("d"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["load_day"]: r["n_rows"] for r in days.collect()}
    assert got == want
    assert all(r["is_late"] == (r["load_day"].isoformat() >= "2022-03-01") for r in days.collect())


def _assert_current(spark, data_dir, store, **limits):
    got = {r["co_curso"]: r for r in run_incremental(spark, data_dir, store, **limits).collect()}
    want = {r["co_curso"]: r for r in course_features_core(spark, data_dir).collect()}
    assert got.keys() == want.keys() and want
    for k, row in want.items():
        g = got[k]
        for c in ("nt_ger", "qe_i63", "qe_i57", "qe_i23_ordinal"):
            assert abs(g[c] - row[c]) < 1e-9
        assert g["qe_i15_shares"].keys() == row["qe_i15_shares"].keys()
        assert all(abs(g["qe_i15_shares"][x] - v) < 1e-9 for x, v in row["qe_i15_shares"].items())


def test_incremental_matrix_resumes_and_matches_batch(spark, mid_dir, tmp_path):
    store = str(tmp_path / "store")
    run_incremental(spark, mid_dir, store, max_batches=2).count()
    _assert_current(spark, mid_dir, store)


def test_incremental_matrix_follows_tables_that_grow(spark, mid_dir, tmp_path):
    # two loads within one month, then rows dated before those already applied
    day = F.dayofmonth("loaded_at")
    january = F.col("loaded_at") < "2022-02-01"
    for part in (january & (day % 2 == 0) & (day < 20), january & (day >= 20), ~january | ((day % 2 == 1) & (day < 20))):
        for t in TABLES:
            read_table(spark, mid_dir, t).where(part).write.mode("append").parquet(f"{tmp_path}/{t}.parquet")
        _assert_current(spark, str(tmp_path), str(tmp_path / "store"))


def test_all_batches_of_a_run_come_from_one_scan_of_each_table(spark, mid_dir, tmp_path, monkeypatch):
    plans, read = [], []

    def apply(store, delta, *args):
        read.extend(delta.inputFiles())
        return merge(store, delta, *args)

    def planned(*tables):
        out = contributions(*tables)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    contributions = incremental.contributions
    monkeypatch.setattr(incremental, "contributions", planned)
    merge = incremental.IncrementalCoreMatrix.apply
    monkeypatch.setattr(incremental.IncrementalCoreMatrix, "apply", apply)
    run_incremental(spark, mid_dir, str(tmp_path / "store")).count()
    versions = spark.read.schema(incremental.MARKER_SCHEMA).json(f"{tmp_path}/store/progress").orderBy("version").collect()
    assert len(versions) > 3
    assert [p.count("FileScan parquet") for p in plans] == [len(TABLES)]
    assert read and all("/store/batches/" in f for f in read)
    times = [r[0] for t in TABLES for r in read_table(spark, mid_dir, t).select(F.unix_micros("loaded_at")).collect()]
    assert [v["n_rows"] for v in versions] == [sum(t <= v["upto"] for t in times) for v in versions]


def test_incremental_matrix_of_odd_rows(spark, tmp_path):
    # made-up answers: missing keys and texts, unreadable and off-scale values, repeated respondents
    day = [f"2022-0{m}-15 12:00:00" for m in (1, 2, 2, 4, 6)]
    courses = [1, 1, None, 2, 1]
    values = {"exam_scores": {"nt_ger": ["50.5", "0", "70", " 40 ", None]},
              "perception_answers": {"qe_i63": ["5", "x", "4", "3", "2"], "qe_i57": ["4", "4", "4", "2", "8"]},
              "admission_answers": {"qe_i15": ["a ", None, "A", "", "A"]},
              "study_answers": {"qe_i23": ["A", "b", "C", "E", "?"]}}
    for t in TABLES:
        rows = [{"resp_id": i // 2, "co_curso": courses[i], "loaded_at": day[i]} | {c: v[i] for c, v in values[t].items()}
                for i in range(5)]
        found = spark.createDataFrame(rows, "resp_id long, co_curso long, loaded_at string, " + ", ".join(f"{c} string" for c in values[t]))
        found = found.union(found.where("resp_id = 0"))
        found.select(*[(F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[t].fields]).write.parquet(f"{tmp_path}/{t}.parquet")
    _assert_current(spark, str(tmp_path), str(tmp_path / "store"))
    for t in TABLES:
        read_table(spark, str(tmp_path), t).limit(0).write.parquet(f"{tmp_path}/empty/{t}.parquet")
    assert run_incremental(spark, f"{tmp_path}/empty", str(tmp_path / "none")).count() == 0


def test_streams_read_every_row_of_a_table_stored_as_parts(spark, mid_dir, tmp_path):
    exam = read_table(spark, mid_dir, "exam_scores")
    late = F.col("loaded_at") >= "2022-03-01"
    folder = f"{tmp_path}/exam_scores.parquet"
    exam.where(late).coalesce(1).write.parquet(folder)
    exam.where(~late).repartition(3).write.mode("append").parquet(folder)
    days = jobs.streaming_late_arrivals(spark, str(tmp_path)).collect()
    assert sum(r["n_rows"] for r in days) == exam.count()
    means = jobs.streaming_course_score_means(spark, str(tmp_path)).agg(F.sum("n_scores")).first()[0]
    assert means == course_score_means(exam).agg(F.sum("n_scores")).first()[0]


def test_older_rows_of_a_later_run_are_counted(spark, mid_dir, tmp_path):
    exam = read_table(spark, mid_dir, "exam_scores")
    late = F.col("loaded_at") >= "2022-03-01"
    src, sink, cp = (str(tmp_path / x) for x in ("src", "sink", "cp"))
    exam.where(late).write.parquet(f"{src}/a")
    jobs.run_late_arrivals(spark, f"{src}/*", sink, cp).count()
    exam.where(~late).write.parquet(f"{src}/b")
    got = jobs.run_late_arrivals(spark, f"{src}/*", sink, cp)
    assert got.agg(F.sum("n_rows")).first()[0] == exam.count()
