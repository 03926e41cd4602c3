import random
import re

import numpy as np

from cohortlens.llm import set_join
from cohortlens.llm.components import components
from cohortlens.llm.set_join import (candidate_links, comparison_tasks, likely_members, linked_sets, near_duplicates,
                                      selective_signatures, signature_counts, signatures)
from tests.llm.frames import documents, repeated_texts, sentence


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]) and label[x] != label[y]:
                low, high = sorted((label[x], label[y]))
                label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def edited_copies(seed):
    """Families of edited copies, from nearly equal to hardly alike, and short texts."""
    rng = random.Random(seed)
    rows = list(repeated_texts(seed))
    for family in range(8):
        words = sentence(rng, rng.choice([3, 6, 12, 30, 100, 400])).split(" ")
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "EDIT", "Edit"])
            rows.append((1000 + len(rows), " ".join(copy)))
    return rows


def test_components_match_all_pairs(spark, monkeypatch):
    for seed, words, percent, cap in ((1, 4, 85, 4000), (2, 5, 80, 6)):
        monkeypatch.setattr(set_join, "GROUP_DOCS", cap)
        rows = edited_copies(seed)
        got = near_duplicates(documents(spark, rows).repartition(4), words=words, percent=percent).collect()
        assert {r.id: (r.n_shingles, r.component) for r in got} == expected(rows, words, percent)
        assert len(got) == len(rows)
    assert near_duplicates(documents(spark, rows).where("doc_id < -9")).count() == 0


def test_few_long_texts_are_compared_in_parts(spark, monkeypatch):
    groups = spark.range(300).selectExpr("id", "0L AS component")
    placed = comparison_tasks(groups, groups.selectExpr("id", "1L << 20 AS n_bytes"), 8).collect()
    tasks: dict = {}
    for r in placed:
        tasks.setdefault(r.task, set()).add(r.id)
    assert max(map(len, tasks.values())) < 40  # MB of text
    together = {(a, b) for ids in tasks.values() for a in ids for b in ids}
    assert len(together) == 300 * 300

    monkeypatch.setattr(set_join, "GROUP_BYTES", 3000)  # large groups are searched again
    monkeypatch.setattr(set_join, "SHARD_SIGNATURES", 1000)
    rows = edited_copies(3)
    got = near_duplicates(documents(spark, rows).repartition(4), words=4, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == expected(rows, 4, 85)


def test_near_copies_give_few_candidate_links(spark):
    rng = random.Random(8)
    words = sentence(rng, 300).split(" ")
    rows = [(i, " ".join(words[:i] + ["edit"] + words[i + 1:])) for i in range(200)]
    texts = documents(spark, rows).selectExpr("doc_id AS id", "text").coalesce(2)
    links = candidate_links(texts, signatures, 4, 85, 16).collect()
    assert len(links) < 2 * len(rows)
    assert dict(components(spark.createDataFrame(links)).collect()) == {i: 0 for i in range(200)}


def test_only_members_of_large_groups_are_shuffled_again(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(set_join, "GROUP_DOCS", 5)
    monkeypatch.setattr(set_join, "candidate_links", lambda texts, *rest: seen.append(texts) or spark.createDataFrame([], "a long, b long"))
    texts = spark.range(1000).selectExpr("id", "concat('text ', id) AS text")
    groups = spark.range(40).selectExpr("id", "id - id % 20 AS component")
    set_join.divide_large_groups(groups, texts, texts.selectExpr("id", "8L AS n_bytes"), 4, 85, 2)
    assert sorted(r.id for r in seen[0].collect()) == list(range(40))
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [line for line in plan if "Join " in line]
    assert "merge" in joins[0] and "broadcast" in joins[1]  # the bitmap comes first


def test_no_member_is_left_out(spark, monkeypatch):
    texts = spark.range(-5000, 5000).selectExpr("id", "'x' AS text")
    ids = texts.where("id % 10 = 0").select("id")
    for words, most in ((1 << 19, 2500), (4, 10_000)):  # a full bitmap lets all pass
        monkeypatch.setattr(set_join, "MASK_WORDS", words)
        got = likely_members(texts, ids)
        assert ids.join(got, "id", "left_anti").count() == 0
        assert got.columns == texts.columns and 1000 <= got.count() <= most


def test_signatures_are_counted_beforehand():
    rng = np.random.default_rng(5)
    for percent in (80, 85):
        size = np.array([0, 1, 2, 7, 40, 300, 5000, 60_000])
        shingle = np.concatenate([np.sort(rng.integers(0, 1 << 62, n).astype(np.uint64)) for n in size])
        text, _ = signatures(shingle, np.concatenate([[0], np.cumsum(size)]), percent)
        found, told = np.bincount(text, minlength=len(size)), signature_counts(size, percent)
        assert (found <= told + 4).all() and told.sum() < 1.3 * found.sum()


def test_selective_signatures_find_links_and_little_else():
    rng = np.random.default_rng(6)
    for percent in (80, 85):
        for size in (1, 2, 4, 5, 6, 9, 20, 100, 1000, 20_000):
            differ = (100 - percent) * size // 100  # shingles that the smaller of two barely linked sets lacks
            for cut in (differ, size // 2):
                for _ in range(20 if size < 10_000 else 2):
                    whole = rng.integers(0, 1 << 62, size).astype(np.uint64)
                    pair = [np.sort(whole), np.sort(whole[cut:])]
                    text, found = selective_signatures(np.concatenate(pair), np.array([0, size, 2 * size - cut]), percent)
                    assert len(found) < 900
                    met = bool(np.intersect1d(found[text == 0], found[text == 1]).size)
                    if cut == differ:
                        assert met
                    elif size >= 100:
                        assert not met


def test_linked_sets_with_many_blocks(monkeypatch):
    monkeypatch.setattr(set_join, "INDEX_SETS", 5)
    rng = np.random.default_rng(0)
    for _ in range(20):
        base = rng.integers(0, 400, 60)
        sets = [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.1]), rng.integers(0, 400, 60), base)[:rng.integers(40, 60)])
                for _ in range(40)]
        rows = {i: set(s.tolist()) for i, s in enumerate(sets)}
        label = list(range(40))
        for i in rows:
            for j in rows:
                if 100 * len(rows[i] & rows[j]) >= 85 * len(rows[i] | rows[j]):
                    label = [label[i] if x == label[j] else x for x in label]
        got = linked_sets(sets, 85).tolist()
        assert len(set(zip(got, label))) == len(set(got)) == len(set(label))


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    got = dict(components(spark.createDataFrame(path + star + [(7, 7)], "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
