"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.blocks import write_blocks
from cohortlens.llm.superkmers import repeated_tokens, word_tokens
from cohortlens.llm.textops import dense_rank, distinct_words, ranges


def window_ranks(tokens: np.ndarray, window: int) -> np.ndarray:
    """Rank of tokens[i:i + window] for every i, by sorting ever longer windows."""
    span = 1
    while span < window:
        step = min(span, window - span)
        tokens = dense_rank((tokens[:-step] << 32) | tokens[step:])
        span += step
    return tokens


def _first_holders(window: int):
    def first_holders(data, offsets, key, windows, first):
        coded, bounds = distinct_words(data, offsets)
        ids = np.asarray(coded.indices, np.int64)
        rank = window_ranks(ids, window)[ranges(bounds[:-1], windows)]
        least = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, rank, np.repeat(first, windows))
        return least[rank]
    return first_holders


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window: int = 50) -> DataFrame:
    """Remove each word covered by a window of words that also starts in a document with a smaller id.

    Words are separated by ASCII white space and kept unchanged. Windows are judged on
    the input, never on what is left, so the result depends on the ids alone.
    Returns (id, n_words, n_removed, kept), ``kept`` being the remaining words joined by
    single spaces. Null and empty texts have no words. Rows without an id are left out;
    rows that repeat an id count as one document and are never removed for each other.
    """
    def finish(ids, data, offsets, bounds, covered):
        raw, total = data.tobytes(), np.concatenate([[0], np.cumsum(covered)])
        removed = total[bounds[1:]] - total[bounds[:-1]]
        kept = []
        for k in range(len(ids)):
            text = raw[offsets[k]:offsets[k + 1]]
            if removed[k]:
                text = b" ".join(compress(text.split(), (~covered[bounds[k]:bounds[k + 1]]).tolist()))
            kept.append(text)
        return pa.table({"id": pa.array(ids), "n_words": pa.array(np.diff(bounds)), "n_removed": pa.array(removed),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    blocks = write_blocks(docs, id_col, text_col, one_space=True)
    return repeated_tokens(blocks, word_tokens, window, _first_holders(window), finish,
                           "id long, n_words long, n_removed long, kept string")


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats of 50 words or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_windows(docs).selectExpr(
        "id AS doc_id", "n_words", "n_removed", "sha2(cast(kept AS binary), 256) AS kept_sha256")
