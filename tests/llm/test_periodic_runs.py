import hashlib
import random
from fractions import Fraction

import numpy as np

from cohortlens.llm.periodic_runs import find_runs, periodic_runs, run_summary
from tests.llm.frames import documents, repeated_texts


def plain_runs(words):
    """All runs by comparing every word with the one a period on, for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start) + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def periodic_text(rng, n):
    """Words from a small alphabet, with periodic passages inside periodic passages."""
    words = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(n)]
    for _ in range(rng.randint(0, 4)):
        a, p = rng.randrange(n), rng.randint(1, max(1, n // 5))
        for i in range(a + p, min(n, a + int(p * rng.uniform(2, 9)))):
            words[i] = words[i - p]
    return words


def test_runs_match_comparing_all_periods():
    rng = random.Random(1)
    texts = [periodic_text(rng, rng.choice([1, 5, 24, 60, 150, 400])) for _ in range(400)] + [[], [7] * 300, [1, 2] * 90]
    texts += [([1] * 5 + [2]) * 40, (([1, 2] * 9 + [3]) * 6 + [4]) * 5]
    bounds = np.cumsum([0] + [len(t) for t in texts])
    got = [[] for _ in texts]
    for text, *run in zip(*(x.tolist() for x in find_runs(np.array(sum(texts, []), np.int64), bounds))):
        got[text].append(tuple(run))
    assert got == [plain_runs(t) for t in texts]
    assert [len(x) for x in find_runs(np.zeros(0, np.int64), np.zeros(1, np.int64))] == [0] * 4


def test_documents_and_their_digests(spark):
    rng = random.Random(2)
    rows = repeated_texts(3) + [(1000 + i, " \n".join(f"w{x}é" for x in periodic_text(rng, 200))) for i in range(60)]
    rows += [(2000, "la " * 60_000), (2001, "a b  c\x0b" * 5), (2001, "a b  c\x0b" * 5)]
    docs = documents(spark, rows).withColumnRenamed("lang", "runs").withColumnRenamed("source", "id")
    got = sorted(run_summary(docs.repartition(5)).collect())
    want = []
    for i, text in rows:
        words = (text or "").encode().split()
        codes = {w: k for k, w in enumerate(words)}
        runs = [(0, 60_000, 1)] if i == 2000 else plain_runs([codes[w] for w in words])
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        dropped = {k for a, n, p in runs for k in range(a + p, a + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        listed = "".join("%d,%d,%d\n" % r for r in runs)
        want.append((i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                     hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    key = lambda r: (r[0], r[-1])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert periodic_runs(docs.limit(0)).count() == 0
