import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.frames import documents, repeated_texts, sentence

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "left", "id", "rate"]


def test_stages_keep_rows_once_and_columns(spark, tmp_path):
    rng = random.Random(12)
    copied = sentence(rng, 90)
    rows = repeated_texts(6, 30) + [(2000 + i, sentence(rng, 80)) for i in range(200)]
    rows += [(3000, copied), (3001, copied), (3002, copied + " end"), (3003, "start of text " + copied)]
    rows += [(3003, "another text under that id"), (3003, "another text under that id")]
    ids = [i for i, _ in rows]
    docs = documents(spark, rows).withColumns({c: F.lit(1) for c in COLUMNS[5:]})
    labels = [(i, int(i % 7 > 0), int(i % 7 == 1)) for i in ids[::2]] + [(None, None, None), (-99, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    counts = {i: ids.count(i) for i in ids}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == COLUMNS, name
        found = [r.doc_id for r in got.select("doc_id").collect()]
        assert found and all(found.count(i) <= counts[i] for i in found), name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    one = {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()}
    assert {3000, 3001, 3002} & one == {3000}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert 3001 not in cut and cut[3000].text == copied and cut[3002].n_chars == len(cut[3002].text) < 10


def test_all_stages_in_a_row(spark, tmp_path):
    rng = random.Random(13)
    rows = [(i, sentence(rng, 60)) for i in range(150)] + [(500, None), (501, "")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() > 140
