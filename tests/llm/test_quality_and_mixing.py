import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm.blocks import write_blocks
from cohortlens.llm.mixing import fit_rates, mix_documents
from cohortlens.llm.ngram_quality import discounts, judge_quality, level_counts, log_probabilities, perplexities, rare_counts
from cohortlens.session import work_dir
from tests.llm.frames import documents, repeated_texts, sentence


def test_probabilities_of_each_context_sum_to_one():
    rng = np.random.default_rng(0)
    text = rng.choice(np.frombuffer(b"abcd", np.uint8), 3000, p=[0.5, 0.3, 0.15, 0.05]).astype(np.int64)
    gram = np.zeros(len(text), np.int64)
    for k in range(5):
        gram[k:] |= text[:len(text) - k] << (8 * k)
    seen, count = np.unique(gram[4:], return_counts=True)
    triples = np.unique(seen & 0xFFFFFF)
    pairs = np.bincount(triples & 0xFFFF, minlength=1 << 16)
    rare = [rare_counts(level_counts(seen, count, order)[1]) for order in (3, 4, 5)]
    for context in (seen[0] >> 8, seen[50] >> 8, 0x7A7A6162, 0x7A7A7A7A):  # seen, seen, partly seen, unseen
        asked = (int(context) << 8) + np.arange(256)
        assert abs(np.exp2(log_probabilities(seen, count, asked, pairs, rare)).sum() - 1) < 1e-6


def plain_bits(texts, trained):
    """Information of each text under an interpolated Kneser-Ney model kept in dictionaries."""
    grams = lambda t: [("\n" * 4 + t)[i:i + 5] for i in range(len(t))]
    counts = {5: Counter(g for t in trained for g in grams(t))}
    for n in (4, 3, 2, 1):
        counts[n] = Counter(g[1:] for g in {g[4 - n:] for g in counts[5]})
    cut = {n: discounts([sum(c == k for c in counts[n].values()) for k in (1, 2, 3, 4)]) for n in (2, 3, 4, 5)}
    total, saved = defaultdict(int), defaultdict(float)
    for n in (2, 3, 4, 5):
        for g, c in counts[n].items():
            total[g[:-1]] += c
            saved[g[:-1]] += cut[n][min(c, 3)]

    def chance(g):
        if len(g) == 1:
            return (counts[1][g] + 0.5) / (sum(counts[1].values()) + 128)
        if not total[g[:-1]]:
            return chance(g[1:])
        c = counts[len(g)][g]
        return (c - cut[len(g)][min(c, 3)] + saved[g[:-1]] * chance(g[1:])) / total[g[:-1]]

    return [-sum(math.log2(chance(g)) for g in grams(t)) for t in texts]


def test_information_matches_a_plain_model_however_texts_are_dealt(spark, monkeypatch):
    rng = random.Random(11)
    rows = [(i, re.sub("[^ -~]", "", sentence(rng, rng.randint(0, 60)))) for i in range(150)]
    trusted = spark.createDataFrame([(i,) for i in range(120)], "id long")
    found = []
    for parts, size in ((1, 6 << 20), (9, 900)):
        monkeypatch.setattr(write_blocks, "__defaults__", (False, size))
        got = perplexities(documents(spark, rows).repartition(parts), trusted).collect()
        found.append({r.id: r.bits for r in got})
        trained = [t for i, t in rows if i < 120 and i not in {r.id for r in got if r.held_out}]
    want = dict(zip((i for i, _ in rows), plain_bits([t for _, t in rows], trained)))
    for bits in found:
        assert bits.keys() == want.keys() and all(abs(bits[i] - want[i]) <= 1e-5 * (1 + want[i]) for i in want)


def test_blocks_are_removed_once_the_result_is_saved(spark):
    folder = Path(urlparse(work_dir(spark)).path, "cohortlens", "blocks")
    before = set(folder.glob("*"))
    docs = documents(spark, [(1, "one text"), (2, "another")])
    assert perplexities(docs, docs.selectExpr("doc_id AS id")).count() == 2
    assert set(folder.glob("*")) == before


def test_repeated_ids_give_one_result_a_row(spark):
    docs = documents(spark, [(1, "one text"), (1, "other text"), (2, "a third one")]).withColumn(
        "lang", F.when(F.col("text") == "one text", "de").otherwise("en"))
    got = judge_quality(docs, docs.selectExpr("doc_id AS id")).collect()
    assert sorted((r.id, r.lang) for r in got) == [(1, "de"), (1, "de"), (2, "en")]


def test_noise_is_rejected_and_clean_text_kept(spark):
    # Corrupted text made up for the test.
    rng = random.Random(1)
    rows = [(i, sentence(rng, rng.randint(5, 200))) for i in range(300)]
    noise = [(1000 + i, "".join(chr(rng.randint(33, 126)) for _ in range(rng.randint(100, 900)))) for i in range(40)]
    odd = [(2000, None), (2001, "")]
    trusted = spark.createDataFrame([(i,) for i in range(200)] + [(None,)], "id long")
    docs = documents(spark, rows + noise + odd)
    got = {r.id: r.keep for r in judge_quality(docs, trusted).collect()}
    assert len(got) == len(rows + noise + odd)
    assert not any(got[i] for i, _ in noise) and got[2000] and got[2001]
    assert sum(got[i] for i, _ in rows) > 0.97 * len(rows)
    assert all(r.keep for r in judge_quality(docs, trusted.limit(0)).collect())
    assert judge_quality(docs.limit(0), trusted).count() == 0


def test_half_of_many_trusted_documents_train_the_model(spark):
    # Random letters made up for the test: only a text that the model has seen is likely.
    rng = np.random.default_rng(4)
    n = 48_000
    letters = rng.integers(97, 123, (n, 40), np.uint8)
    docs = documents(spark, [(i, x.tobytes().decode()) for i, x in enumerate(letters)])
    got = np.array([r.perplexity for r in judge_quality(docs, docs.selectExpr("doc_id AS id")).select("perplexity").collect()])
    seen = (got < (got.min() + got.max()) / 2).sum()
    assert len(got) == n and 0.48 * n < seen < 0.52 * n


def test_rates_meet_the_targets(spark):
    rng = random.Random(2)
    rows = []
    for i in range(500):
        p = [rng.random() ** 3 for _ in range(3)]
        rows.append((i, rng.randint(0, 900), [x / sum(p) for x in p]))
    members = spark.createDataFrame(rows, "id long, n_tokens long, p array<double>")
    for targets in ([60000.0, 30000.0, 20000.0], [150000.0, 20000.0, 9000.0]):
        rated = fit_rates(members, targets).collect()
        assert min(r.rate for r in rated) >= 0
        got = np.array([[r.rate * r.n_tokens * x for x in r.p] for r in rated]).sum(0)
        assert np.abs(got - targets).max() < 0.001 * sum(targets)


def test_rates_come_as_near_as_possible(spark):
    # No document is mostly of the third domain, so its target is out of reach.
    rng = np.random.default_rng(9)
    p = rng.dirichlet([4, 2, 0.5], 300)
    n = rng.integers(1, 500, 300)
    members = spark.createDataFrame([(i, int(n[i]), p[i].tolist()) for i in range(300)], "id long, n_tokens long, p array<double>")
    full = n @ p
    for targets, most in (([0.1, 0.1, 3.0] * full, np.inf), (full * [0.9, 0.2, 0.2], 1.0), (full * 0.5, 1.0), (full * 2, 1.0)):
        # plain projected gradient with small steps
        rate, weight = np.ones(300), n[:, None] * p / full.sum()
        goal = targets / full.sum()
        for _ in range(20_000):
            rate = np.clip(rate - weight @ (rate @ weight - goal) / (weight ** 2).sum(), 0, most)
        got = {r.id: r.rate for r in fit_rates(members, targets.tolist(), most=most).collect()}
        rates = np.array([got[i] for i in range(300)])
        assert rates.min() >= 0 and rates.max() <= most
        far = lambda r: np.linalg.norm(r @ weight - goal)
        assert far(rates) <= min(far(np.ones(300)), 1.1 * far(rate) + 0.003)


def test_mixing_lowers_unwanted_documents(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 50) + (" grumble nitwit" * 3 if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, "toxic" if i % 4 == 0 else "good") for i in range(200)], "id long, domain string")
    docs = documents(spark, rows + [(900, None)])
    rates = {r.id: r.rate for r in mix_documents(docs, labels).collect()}
    assert len(rates) == 401
    assert max(rates[i] for i in range(200, 400, 4)) < 0.5 and min(rates[i] for i in range(201, 400, 4)) >= 1
    assert mix_documents(documents(spark, repeated_texts()), labels.limit(0)).count() == len(repeated_texts())
    assert mix_documents(docs.limit(0), labels).count() == 0
