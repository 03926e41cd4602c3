"""Text quality by the perplexity of a Kneser-Ney byte n-gram model of trusted text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import exchange, expand, read_block, save, short_lived_blocks, squeeze
from cohortlens.llm.textops import group_bounds, mix, slices

#: Bytes in an n-gram; the first ORDER - 1 of them are the context.
ORDER = 5
#: Share of trusted text of a language that a threshold lets pass.
QUANTILE = 0.999
#: Bytes of average text that a document's own text is weighed against, which steadies short ones.
PRIOR_BYTES = 100
_PAIRS = 1 << 16


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte of the texts, as a number.

    Before its first byte a text continues a line break."""
    size = np.diff(offsets)
    padded = np.full(len(data) + (ORDER - 1) * len(size), 10, np.int64)
    inner = np.arange(len(data)) + np.repeat((np.arange(len(size)) + 1) * (ORDER - 1), size)
    padded[inner] = data
    gram = np.zeros(len(padded), np.int64)
    for k in range(ORDER):
        gram[k:] |= padded[:len(padded) - k] << (8 * k)
    return gram[inner]


def rare_counts(counts: np.ndarray) -> np.ndarray:
    """How many of the counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(rare: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from ``rare_counts`` of all n-grams."""
    n = np.asarray(rare, float)
    if (n == 0).any():
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    cut = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.concatenate([[0], np.clip(cut, 0.05, [0.95, 1.9, 2.9])])


def _level(gram: np.ndarray, count: np.ndarray, asked: np.ndarray, lower: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """Interpolated probabilities of the asked n-grams, from sorted distinct n-grams and their counts."""
    cut = discounts(rare)
    context = gram >> 8
    heads = group_bounds(context)
    total = np.add.reduceat(count, heads[:-1])
    saved = np.add.reduceat(cut[np.minimum(count, 3)], heads[:-1])
    at = np.searchsorted(context[heads[:-1]], asked >> 8)
    at = np.minimum(at, len(total) - 1)
    known = context[heads[:-1]][at] == asked >> 8
    place = np.minimum(np.searchsorted(gram, asked), len(gram) - 1)
    own = np.where(gram[place] == asked, count[place], 0)
    higher = (own - cut[np.minimum(own, 3)] + saved[at] * lower) / total[at]
    return np.where(known, higher, lower)


def level_counts(gram: np.ndarray, count: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of an order and how often they count, from those of the highest order.

    Below the highest order, an n-gram counts as often as different bytes come before it.
    """
    if order == ORDER:
        return gram, count
    keep = (1 << (8 * order)) - 1
    return np.unique(np.unique(gram & ((keep << 8) | 255)) & keep, return_counts=True)


def log_probabilities(gram: np.ndarray, count: np.ndarray, asked: np.ndarray, pairs: np.ndarray,
                      rare: np.ndarray) -> np.ndarray:
    """Log2 probability of the last byte of each asked n-gram after the others.

    ``gram`` holds the sorted distinct trained n-grams that end in the same byte triples as
    the asked ones; ``pairs`` the continuation counts of byte pairs, and ``rare`` for the
    orders from 3 on the ``rare_counts`` of the whole corpus.
    """
    single = pairs.reshape(256, 256).astype(bool).sum(0) + 0.5
    chance = (single / single.sum())[asked & 255]
    known = np.flatnonzero(pairs)
    if len(known):
        chance = _level(known, pairs[known], asked & 0xFFFF, chance, rare_counts(pairs[known]))
    for order in range(3, ORDER + 1):
        if len(gram):
            chance = _level(*level_counts(gram, count, order), asked & ((1 << (8 * order)) - 1), chance, rare[order - 3])
    return np.log2(chance)


def _mark_trusted(blocks: DataFrame, trusted: DataFrame) -> DataFrame:
    """Blocks with the trusted ids in each: those to train on (``train``) and those to set thresholds by (``check``).

    A hash of the id deals the trusted documents into two halves. If one is empty, all
    serve both ends. Only ids are shuffled, not texts.
    """
    def listed(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(row["ids"], "i8")
                yield pa.record_batch({"id": pa.array(ids), "block": pa.array(np.full(len(ids), row["block"]))})

    wanted = trusted.select(F.col("id").cast("long").alias("id")).where("id IS NOT NULL").distinct()
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    marks = save(blocks.select("ids", "block").mapInArrow(listed, "id long, block long").join(wanted, "id").groupBy("block")
                 .agg(F.collect_set(F.when(half == 0, F.col("id"))).alias("train"),
                      F.collect_set(F.when(half == 1, F.col("id"))).alias("check")), "trusted")
    if marks.agg(F.least(F.sum(F.size("train")), F.sum(F.size("check")))).first()[0] == 0:
        every = F.concat("train", "check")
        marks = marks.select("block", every.alias("train"), every.alias("check"))
    return blocks.join(marks, "block", "left")


def perplexities(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits, n_bytes, held_out): the total information of each text under a model of trusted ones.

    The model counts the n-grams of half of the documents whose ids ``trusted`` holds; the
    others are ``held_out``. Each block asks for the n-grams that it holds; shards of n-grams
    that share a byte pair join these with the trained counts.
    """
    with short_lived_blocks(docs, id_col, text_col) as blocks:
        return save(_score(_mark_trusted(blocks, trusted)), "perplexity")


def _score(blocks: DataFrame) -> DataFrame:
    """The result of ``perplexities`` for marked blocks."""

    def counted(row):
        """Per slice of a block: the n-grams at every byte, which of them to train on, ids and bounds."""
        ids, data, offsets = read_block(row["ids"], row["sizes"], row["text"])
        trained = np.isin(ids, np.array(row["train"] or [], np.int64))
        for a, b in slices(data, offsets):
            bounds = offsets[a:b + 1] - offsets[a]
            yield (_grams(data[offsets[a]:offsets[b]], bounds), np.repeat(trained[a:b], np.diff(bounds)),
                   ids[a:b], bounds)

    def triples(batches):
        for batch in batches:
            for row in batch.to_pylist():
                seen = [np.unique(gram[train] & 0xFFFFFF) for gram, train, _, _ in counted(row)]
                yield pa.record_batch({"triple": pa.array(np.unique(np.concatenate(seen)))})

    pairs = np.zeros(_PAIRS, np.int64)
    for r in (blocks.mapInArrow(triples, "triple long").distinct()
              .groupBy(F.expr("triple & 65535").alias("pair")).count().collect()):
        pairs[r.pair] = r["count"]

    def by_shard(gram, shards):
        """N-grams ordered by shard, and where each shard starts; all that end alike share one."""
        shard = (mix(((gram >> 8) & 0xFFFF).astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        return order, np.searchsorted(shard[order], np.arange(shards + 1))

    def trained_counts(parts):
        """N-grams to train on and their counts, once per slice that holds them."""
        own, times = zip(*(np.unique(gram[train], return_counts=True) for gram, train, _, _ in parts))
        return np.concatenate(own), np.concatenate(times)

    def merged(trained, times):
        order = np.argsort(trained)
        heads = group_bounds(trained[order])
        return trained[order][heads[:-1]], np.add.reduceat(times[order], heads[:-1]) if len(trained) else times

    def own_counts(batches):
        for batch in batches:
            for row in batch.to_pylist():
                if row["train"]:
                    own, times = merged(*trained_counts(counted(row)))
                    order, cuts = by_shard(own, spread)
                    used = np.flatnonzero(np.diff(cuts))
                    parts = [order[cuts[s]:cuts[s + 1]] for s in used]
                    yield pa.record_batch({"shard": pa.array(used, pa.int32()),
                                           "trained": pa.array([squeeze(own[x]) for x in parts], pa.binary()),
                                           "times": pa.array([squeeze(times[x]) for x in parts], pa.binary())})

    def count_rare(table):
        gram, count = merged(*(np.concatenate([expand(x, "i8") for x in table.column(c).to_pylist()]) for c in ("trained", "times")))
        found = np.concatenate([rare_counts(level_counts(gram, count, order)[1]) for order in range(3, ORDER + 1)])
        return pa.table({"place": pa.array(np.arange(len(found))), "n": pa.array(found)})

    # the discounts must not depend on how the n-grams are dealt to shards
    spread = max(1, blocks.count() // 4)
    rare = np.zeros((ORDER - 2, 4), np.int64)
    for r in (blocks.mapInArrow(own_counts, "shard int, trained binary, times binary").groupBy("shard")
              .applyInArrow(count_rare, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()):
        rare.flat[r.place] = r.n

    def ask(row, shards):
        parts = list(counted(row))
        held = np.unique(np.concatenate([np.unique(gram) for gram, _, _, _ in parts]))
        own, times = trained_counts(parts)
        order, starts = by_shard(held, shards)
        trained, cuts = by_shard(own, shards)
        for s in np.flatnonzero(np.diff(starts)):
            mine = trained[cuts[s]:cuts[s + 1]]
            yield int(s), squeeze(held[order[starts[s]:starts[s + 1]]]), squeeze(own[mine]), squeeze(times[mine])

    def answer(table):
        rows = table.to_pylist()
        trained = np.concatenate([expand(r["trained"], "i8") for r in rows])
        times = np.concatenate([expand(r["times"], "i8") for r in rows])
        gram, count = merged(trained, times)
        for r in rows:
            found = log_probabilities(gram, count, expand(r["asked"], "i8"), pairs, rare)
            yield r["block"], r["shard"], squeeze(found.astype(np.float32))

    def finish(row, answers, shards):
        parts = list(counted(row))
        held = np.unique(np.concatenate([np.unique(gram) for gram, _, _, _ in parts]))
        told = sorted(answers.to_pylist(), key=lambda r: r["shard"])
        bits = np.zeros(len(held))
        if told:
            bits[by_shard(held, shards)[0]] = -np.concatenate([expand(r["bits"], "f4") for r in told])
        total = [np.diff(np.concatenate([[0.0], np.cumsum(bits[np.searchsorted(held, gram)])])[bounds])
                 for gram, _, _, bounds in parts]
        ids = np.concatenate([p[2] for p in parts])
        return pa.table({"id": pa.array(ids), "bits": pa.array(np.concatenate(total)),
                         "n_bytes": pa.array(np.concatenate([np.diff(p[3]) for p in parts])),
                         "held_out": pa.array(np.isin(ids, np.array(row["check"] or [], np.int64)))})

    return exchange(blocks, ask, answer, finish, "asked trained times", "bits",
                    "id long, bits double, n_bytes long, held_out boolean")


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """(id, lang, perplexity, threshold, keep) of every document.

    ``trusted`` holds the ids (column ``id``) of trusted documents. Half of them, chosen by
    hash, train the model; all others set the thresholds: per language, the ``quantile`` of
    their perplexities, each rounded up to 1/10,000 to bound the values counted. Perplexity
    is per byte, each text being averaged with ``PRIOR_BYTES`` of text of average perplexity.
    A language without trusted documents (or a null one) takes the threshold over all of
    them; with no trusted documents at all, everything is kept. Null and empty texts score
    as average. Rows without an id are left out; every other row has one result, and rows
    that repeat an id count as of one language, the first by name.
    """
    scored = perplexities(docs, trusted, id_col, text_col)
    checked = scored.where("held_out")
    total = checked.agg(F.sum("bits") / F.sum("n_bytes")).first()[0] or 0.0
    perplexity = F.pow(2.0, (F.col("bits") + PRIOR_BYTES * total) / (F.col("n_bytes") + PRIOR_BYTES))
    lang = (docs.select(docs[id_col].cast("long").alias("id"), docs[lang_col].cast("string").alias("lang"))
            .groupBy("id").agg(F.min("lang").alias("lang")))
    level = F.percentile("perplexity", F.lit(quantile), F.col("count")).alias("threshold")
    ranked = (checked.withColumn("perplexity", F.ceil(perplexity * 10_000) / 10_000).join(lang, "id")
              .groupBy("lang", "perplexity").count())
    limits = ranked.where("lang IS NOT NULL").groupBy("lang").agg(level)
    overall = ranked.agg(level).first().threshold
    return (scored.withColumn("perplexity", perplexity).join(lang, "id").join(limits, "lang", "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(overall).cast("double")))
            .select("id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("keep")))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good text."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select(F.col("doc_id").alias("id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, the threshold of its language and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_quality(docs, trusted_documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
