"""Strict casts fail on text that is not a clean value, whatever the ANSI setting."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from cohortlens.plans.quality import typed_scan


def _write(spark, folder, rows):
    # made-up exam rows: a clean score, a padded one, a NULL and a comma decimal
    df = spark.createDataFrame(rows, "resp_id long, co_curso long, nt_ger string, nt_fg string")
    df.write.mode("overwrite").parquet(f"{folder}/exam_scores.parquet")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_text_fails(spark, tmp_path, ansi):
    _write(spark, tmp_path, [(1, 10, "45.5", "1"), (2, 10, "45,3", None)])
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises((CapturedException, PySparkException)) as err:
            typed_scan(spark, str(tmp_path), {"nt_ger": "double"}).select("resp_id").collect()
        assert "45,3" in str(err.value)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_clean_text_casts_and_missing_names_are_ignored(spark, tmp_path):
    _write(spark, tmp_path, [(1, 10, "45.5", " 2 "), (2, None, None, "7"), (2, None, None, "7")])
    got = typed_scan(spark, str(tmp_path), {"nt_ger": "double", "nt_fg": "int",
                                            "not_a_column": "double"})
    assert "not_a_column" not in got.columns
    rows = sorted(got.select("resp_id", "co_curso", "nt_ger", "nt_fg").collect(),
                  key=lambda r: (r[0], r[3]))
    assert rows == [(1, 10, 45.5, 2), (2, None, None, 7), (2, None, None, 7)]
