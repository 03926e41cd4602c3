import hashlib

import numpy as np

from cohortlens.llm import digest_index
from cohortlens.llm.digest_index import find_slots, index_digests, mark_repeats, place_digests, text_digests
from tests.llm.frames import documents, repeated_texts


def digest(text):
    return hashlib.sha256("".join(c.lower() if c.isascii() else c for c in text or "").encode()).digest()


def grouped(rows):
    groups: dict = {}
    for i, text in rows:
        groups.setdefault(digest(text), []).append(i)
    return groups


def test_slots_are_minimal_and_perfect():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 5000):
        words = rng.integers(0, 1 << 63, (n, 4)).astype(np.uint64)
        words[:n // 2, :3] = 7  # digests that differ in the last word only
        levels, slot = place_digests(words)
        assert sorted(slot) == list(range(n)) and (find_slots(words, levels) == slot).all()
        assert (find_slots(words + np.uint64(1), levels) < n).all()
        assert sum(map(len, levels)) <= 5 * n


def test_one_of_each_text_stays(spark, monkeypatch):
    monkeypatch.setattr(digest_index, "SHARD_DIGESTS", 20)
    monkeypatch.setattr(digest_index, "_BLOCK_BITS", 3)
    rows = repeated_texts(1) + [(600 + i, "One COPY É of many") for i in range(90)]
    rows += [(800, "one copy É of many"), (801, "one copy é of many"), (802, "x" * 3_000_000), (803, "X" * 3_000_000)]
    docs = documents(spark, rows).withColumnRenamed("lang", "digest").withColumnRenamed("source", "row")
    got = mark_repeats(text_digests(docs.repartition(7))).collect()
    groups = grouped(rows)
    want = {i: (max(ids), len(ids), i == max(ids), d) for d, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(rows)
    assert mark_repeats(text_digests(docs.limit(0))).count() == 0


def test_repeated_rows_keep_one(spark):
    docs = documents(spark, [(5, "a"), (5, "A"), (5, "b"), (4, "a")])
    got = sorted((r.digest == digest("a"), r.id, r.keep_id, r.group_size, r.kept) for r in mark_repeats(text_digests(docs)).collect())
    assert got == [(False, 5, 5, 1, True), (True, 4, 5, 3, False), (True, 5, 5, 3, False), (True, 5, 5, 3, True)]


def test_texts_known_before_are_repeats(spark):
    old, new = repeated_texts(1), repeated_texts(2) + [(9000 + i, t) for i, t in repeated_texts(1)[:30]]
    known = index_digests(text_digests(documents(spark, old)))
    got = {r.id: tuple(r)[1:] for r in mark_repeats(text_digests(documents(spark, new)), known).collect()}
    before, after = grouped(old), grouped(new)
    want = {i: (max(before[d]), len(before[d]), False, d) if d in before else (max(ids), len(ids), i == max(ids), d)
            for d, ids in after.items() for i in ids}
    assert got == want and {r[2] for r in got.values()} == {True, False}
    none = index_digests(text_digests(documents(spark, old).limit(0)))
    assert mark_repeats(text_digests(documents(spark, new)), none).where("kept").count() == len(after)
