import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm.vector_codes import (PIVOTS, compress_vectors, distances, embedding_codes, nearest_entries,
                                         spread_out)


def plain_codes(rows, parts=8, entries=16, rounds=6, scale=4096):
    """Codebooks and codes with every distance computed, in whole Python numbers."""
    v = {i: [math.floor(scale * x) for x in np.array(v, np.float32).tolist()] for i, v in sorted(rows)}
    width = len(next(iter(v.values()))) // parts
    part = lambda x, k: x[k * width:(k + 1) * width]
    books = [[part(x, k) for x in list(v.values())[:entries]] for k in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda x, k: min((far(part(x, k), e), j) for j, e in enumerate(books[k]))
    for _ in range(rounds):
        own = {i: [best(x, k)[1] for k in range(parts)] for i, x in v.items()}
        books = [[[sum(c) // len(c) for c in zip(*mine)] if (mine := [part(v[i], k) for i in v if own[i][k] == j]) else e
                  for j, e in enumerate(books[k])] for k in range(parts)]
    return books, {i: ([best(x, k)[1] for k in range(parts)], sum(best(x, k)[0] for k in range(parts))) for i, x in v.items()}


def clustered(rng, n, size):
    centres = rng.normal(0, 0.4, (9, size))
    return [(i, (centres[i % 9] + rng.normal(0, 0.1, size)).tolist()) for i in range(n)]


def test_codes_match_all_distances(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = clustered(rng, 250, 24)
    rows += [(1000 + i, rows[i][1]) for i in range(20)] + [(2000, [0.0] * 24), (-7, [-0.3] * 24)]
    label = lambda i: None if i % 4 == 0 else i % 3
    odd = [(3000, None, 1), (-3001, [None] + [0.1] * 23, 1), (-3002, [float("nan")] * 24, None),
           (-3003, [float("-inf")] * 24, 2), (-3004, [1e30] * 24, 2), (-3005, [], 1), (3006, [0.5] * 5, 1), (None, [0.1] * 24, 1)]
    table = spark.createDataFrame([(i, v, label(i)) for i, v in rows] + odd, "vec_id long, embedding array<float>, label int")
    clashing = {c: F.lit("x") for c in ("code", "error", "same", "away")}
    table.repartition(5).withColumns(clashing).write.parquet(f"{tmp_path}/embeddings.parquet")
    books, codes = plain_codes(rows)
    got = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    by_label: dict = {}
    for i, (_, error) in codes.items():
        by_label[label(i)] = by_label.get(label(i), 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {i: tuple(r)[1:] for i, r in got.items()} == {
        i: (bytes(code).hex(), error, by_label[label(i)], digest) for i, (code, error) in codes.items()}


def test_few_repeated_and_uneven_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string, id string, v string"
    few = spark.createDataFrame([(2, [0.25] * 10, None, "x", "y"), (2, [0.5] * 10, "a", "x", "y"),
                                 (2, [0.5] * 10, "a", "x", "y")], schema)
    codes, books = compress_vectors(few, parts=4, entries=16, rounds=2)
    assert sorted((r.code, r.error) for r in codes.collect()) == [(b"\0" * 4, 0)] + [(b"\1" * 4, 0)] * 2
    assert [b.shape for b in books] == [(3, 3), (3, 3), (3, 2), (3, 2)]
    codes, books = compress_vectors(few.limit(0))
    assert codes.count() == 0 and books == []


def test_bounds_skip_distances_but_not_the_nearest_entry():
    rng = np.random.default_rng(4)
    points = np.array([v for _, v in clustered(rng, 3000, 8)])
    points = np.floor(points * 4096).astype(np.int64)
    entries = np.concatenate([points[:14], points[3:5]])  # ties
    pivots = spread_out(entries, PIVOTS)
    where, best, computed = nearest_entries(points, distances(points, pivots), entries, pivots)
    every = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert (where == every.argmin(1)).all() and (best == every.min(1)).all()
    assert computed < 0.6 * every.size
