from collections import Counter

from pyspark.sql import functions as F

from cohortlens.operators.frequent import frequent_values


def test_skewed_column_with_millions_of_values(spark):
    """A few heavy values hide among two million that occur once."""
    n = 3_000_000
    heavy = F.when(F.col("id") % 10 == 0, "a").when(F.col("id") % 20 == 1, "b").when(F.col("id") % 50 == 2, "c") \
        .when(F.col("id") % 6 == 3, F.concat(F.lit("d"), (F.col("id") / 60_000).cast("int")))
    df = spark.range(0, n, 1, 7).select(F.coalesce(heavy, F.col("id").cast("string")).alias("v"))
    true = {r.v: r["count"] for r in df.groupBy("v").count().where("count > 1").collect()}
    got = {r.value: r for r in frequent_values(df, ["v"], 0.01).collect()}
    assert len(got) <= 7 * 100
    assert {v for v, c in true.items() if c > 0.01 * n} == {"a", "b", "c"} <= set(got)
    for v, r in got.items():
        assert r.at_least <= true.get(v, 1) <= r.at_most <= r.at_least + 0.01 * n


def test_few_values_are_counted_exactly(spark):
    rows = [("x", 1), ("x", None), (" x", 2), (None, 1), ("", 1), ("x", 3)]
    df = spark.createDataFrame(rows, "p string, q int").repartition(3)
    got = {(r.column, r.value): (r.at_least, r.at_most) for r in frequent_values(df, ["p", "q"], 0.1).collect()}
    want = Counter(("p", p) for p, _ in rows if p is not None) + Counter(("q", str(q)) for _, q in rows if q is not None)
    assert got == {k: (c, c) for k, c in want.items()}
    assert frequent_values(df.limit(0), ["p", "q"], 0.1).count() == 0


def test_frequent_answers_of_a_table(spark, tmp_path):
    from cohortlens.plans.approx import approx_frequent_answers
    from cohortlens.sources.tables import RATING_COLUMNS

    codes = ["1"] * 19 + ["2"] + [None] * 20  # made up for the test: 47.5 % and 2.5 % of the rows
    df = spark.createDataFrame([(i, 7, *[c] * len(RATING_COLUMNS)) for i, c in enumerate(codes)],
                               "resp_id long, co_curso long, " + ", ".join(f"{c} string" for c in RATING_COLUMNS))
    df.write.parquet(str(tmp_path / "perception_answers.parquet"))
    got = approx_frequent_answers(spark, str(tmp_path)).collect()
    assert {(r.question, r.code, r.share_estimate) for r in got} == {(c, "1", 0.475) for c in RATING_COLUMNS}
    low = approx_frequent_answers(spark, str(tmp_path), threshold=0.025).count()
    assert low == 2 * len(RATING_COLUMNS)
