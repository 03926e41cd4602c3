"""Toxicity scores from a weighted lexicon learnt from labelled documents."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import id_and_text

#: Labelled documents that the lexicon is learnt from at most (those with the smallest hashes).
LEXICON_ROWS = 20_000
#: Terms kept at most, by evidence.
LEXICON_TERMS = 2_000
#: Log-likelihood gain over chance that a term needs; chance reaches it once in 3 million.
LEAST_EVIDENCE = 15.0
_PREFIXES = range(4, 9)

#: Letters of other scripts that look like Latin ones, and digits and signs used for letters.
#: "l", "1" and "|" all become "i".
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ω": "w",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "$": "s", "@": "a", "l": "i", "|": "i", "€": "e",
}


class _Fold(dict):
    """Maps a code point to its plain lower-case look-alike, or to a space; filled on use."""

    def __missing__(self, code: int) -> str:
        out = []
        for c in unicodedata.normalize("NFKD", chr(code).lower()):
            c = LOOKALIKES.get(c, c)
            if c.isalpha():
                out.append(c)
            elif not unicodedata.combining(c):
                out.append(" ")
        self[code] = text = "".join(out)
        return text


def fold(text: str, table: _Fold) -> str:
    """Lower-case words without accents, look-alike letters or digit substitutions, each after a space."""
    return " " + " ".join(unicodedata.normalize("NFC", text).translate(table).split()) + " "


def _terms(docs: DataFrame) -> DataFrame:
    """Number of toxic and of all documents with each word start; docs has (id, text, toxic)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic, table = Counter(), Counter(), _Fold()
        for batch in batches:
            for text, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                starts = {w[:k] for w in set(fold(text or "", table).split()) for k in _PREFIXES if len(w) >= k}
                seen.update(starts)
                if label:
                    toxic.update(starts)
        if seen:
            terms = list(seen)
            yield pa.record_batch({"term": pa.array(terms), "toxic": pa.array([toxic[t] for t in terms], pa.int64()),
                                   "seen": pa.array([seen[t] for t in terms], pa.int64())})

    return (docs.mapInArrow(count, "term string, toxic long, seen long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")))


def _automaton(weights: dict[str, float], exceptions: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in weights.items():
        found.add_word(f" {term}", weight)
    for phrase, weight in exceptions.items():
        found.add_word(f" {phrase} ", found.get(f" {phrase} ", 0.0) - weight)
    if len(found):
        found.make_automaton()
    return found


def _features(text: str, found: ahocorasick.Automaton) -> tuple[float, float]:
    """Lexicon weight of a folded text: in total, and per hundred words (on a log scale)."""
    total = max(0.0, sum(w for _, w in found.iter(text))) if len(found) else 0.0
    return math.log1p(total), math.log1p(100 * total / max(1, text.count(" ") - 1))


def _contexts(docs: DataFrame, found: ahocorasick.Automaton) -> DataFrame:
    """Two-word phrases around lexicon matches with their documents; same columns as ``_terms``."""
    def count(batches):
        seen, toxic, table, least = Counter(), Counter(), _Fold(), {}
        for batch in batches:
            for text, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text, phrases = fold(text or "", table), {}
                for end, weight in found.iter(text):
                    start = text.rfind(" ", 0, end + 1)
                    stop = text.find(" ", end)
                    before = text.rfind(" ", 0, start)
                    after = text.find(" ", stop + 1)
                    if before >= 0:
                        phrases[text[before + 1:stop]] = weight
                    if after >= 0:
                        phrases[text[start + 1:after]] = weight
                seen.update(phrases.keys())
                least.update(phrases)
                if label:
                    toxic.update(phrases.keys())
        if seen:
            terms = list(seen)
            yield pa.record_batch({"term": pa.array(terms), "toxic": pa.array([toxic[t] for t in terms], pa.int64()),
                                   "seen": pa.array([seen[t] for t in terms], pa.int64()),
                                   "weight": pa.array([least[t] for t in terms])})

    return (docs.mapInArrow(count, "term string, toxic long, seen long, weight double").groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"), F.first("weight").alias("weight")))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def learn_lexicon(labelled: DataFrame, max_rows: int = LEXICON_ROWS, exceptions: dict[str, float] | None = None):
    """(term weights, exception phrases, calibration) from (id, text, toxic) rows.

    A term is the start of a word that is over-represented in toxic documents; its
    weight is its log-odds. A two-word phrase around a term is an exception if clean
    documents hold it and toxic ones never do. At most ``max_rows`` rows are used,
    chosen by a hash of the id. Rows with a null label are ignored.
    """
    rows = labelled.where("toxic IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(max_rows)
    sizes = rows.groupBy("toxic").count().collect()
    n_toxic = sum(r["count"] for r in sizes if r.toxic)
    n_clean = sum(r["count"] for r in sizes if not r.toxic)
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
        return {}, {}, [math.log(share / (1 - share)), 0.0, 0.0]
    rate, clean = F.col("toxic") / F.col("seen"), F.col("seen") - F.col("toxic")
    share = n_toxic / (n_toxic + n_clean)
    evidence = F.col("toxic") * F.log(rate / share) + F.when(clean > 0, clean * F.log((1 - rate) / (1 - share))).otherwise(0)
    odds = F.log((F.col("toxic") + 0.5) / n_toxic) - F.log((clean + 0.5) / n_clean)
    top = (_terms(rows).where((rate > share) & (evidence > LEAST_EVIDENCE)).withColumn("weight", odds)
           .orderBy(evidence.desc(), "term").limit(LEXICON_TERMS).collect())
    weights: dict[str, float] = {}
    for r in sorted(top, key=lambda r: len(r.term)):  # a longer term adds nothing to its own start
        if not any(r.term[:k] in weights for k in _PREFIXES if k < len(r.term)):
            weights[r.term] = r.weight
    if exceptions is None:
        found = _automaton(weights, {})
        clean = _contexts(rows, found).where("toxic = 0 AND seen >= 3").orderBy(F.desc("seen"), "term") if weights else None
        exceptions = {r.term: r.weight for r in clean.limit(LEXICON_TERMS).collect()} if clean is not None else {}
    found = _automaton(weights, exceptions)

    def measure(batches):
        table = _Fold()
        for batch in batches:
            x = [_features(fold(t or "", table), found) for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"a": pa.array([v[0] for v in x], pa.float64()),
                                   "b": pa.array([v[1] for v in x], pa.float64()), "toxic": batch.column(2)})

    fit = np.array(rows.mapInArrow(measure, "a double, b double, toxic int").collect(), float)
    return weights, exceptions, _logistic(fit[:, :2], fit[:, 2]).tolist()


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_rows: int = LEXICON_ROWS) -> DataFrame:
    """(id, score) of every document, 0 to 1, from its text alone.

    ``labelled`` has (id, text, toxic). Null and empty texts score as texts without any
    match. Repeated rows score alike. Without labels of both kinds, all scores are equal.
    """
    weights, exceptions, fit = learn_lexicon(labelled, max_rows)
    found = _automaton(weights, exceptions)

    def score(batches):
        table = _Fold()
        for batch in batches:
            x = np.array([_features(fold(t or "", table), found) for t in batch.column(1).to_pylist()]).reshape(-1, 2)
            yield pa.record_batch({"id": batch.column(0), "score": pa.array(1 / (1 + np.exp(-(fit[0] + x @ fit[1:]))))})

    return id_and_text(docs, id_col, text_col).mapInArrow(score, "id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels and marked where held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int"))
    training = labels.where(~held_out & F.col("toxic").isNotNull()).orderBy(F.xxhash64("id"), "id").limit(LEXICON_ROWS)
    labelled = id_and_text(docs, "doc_id", "text").join(F.broadcast(training), "id")
    return score_toxicity(docs, labelled).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
