"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps, with the
columns of ``documents``; the last returns each document's place in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import save
from cohortlens.llm.mixing import labelled_domains, mix_documents
from cohortlens.llm.ngram_quality import judge_quality, trusted_documents
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.set_join import near_duplicates
from cohortlens.llm.suffix_dedup import remove_repeated_bytes
from cohortlens.llm.token_ids import tokenizer_json


#: Tokens of good text asked for when mixing, relative to those there are.
GOOD_SHARE = 0.95


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in the column ``id`` of ``ids``."""
    return docs.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents less likely than nearly all trusted text of their language.

    Null and empty texts stay. Of rows that repeat an id, all stay if one of them would.
    """
    return _only(docs, judge_quality(docs, trusted_documents(spark, data_dir)).where("keep"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Texts without words are like no others and stay. Rows that repeat an id are one document.
    """
    return _only(docs, near_duplicates(docs).where("id = component"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; documents with nothing left go.

    Null texts become empty and stay, as do empty ones. Of rows that repeat an id one
    stays, with the first of their texts.
    """
    left = (remove_repeated_bytes(docs).where("n_removed < n_bytes OR n_bytes = 0")
            .groupBy("id").agg(F.min("text").alias("text")))
    rest = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    new = {"text": left["text"], "n_chars": F.length(left["text"]).cast("long")}
    return rest.join(left, rest["doc_id"] == left["id"]).select(*[new[c].alias(c) if c in new else rest[c] for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each document with its sampling rate as the chance, once at most.

    Null and empty texts have a rate too. Rows that repeat an id stay or go together.
    """
    rated = mix_documents(docs, labelled_domains(spark, data_dir), headroom=GOOD_SHARE, most=1.0)
    return _only(docs, rated.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000 < F.col("rate")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens; null and empty texts have one token, their end."""
    return pack_documents(docs, tokenizer_json()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each result being written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), "pipeline")
    return docs
