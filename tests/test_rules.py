"""Itemsets and rules against brute force, a golden report and edge cases."""

import itertools
import random

import pytest

from cohortlens.operators.rules import (association_rules, frequent_itemsets,
                                        grouped_frequent_itemsets, transactions)
from cohortlens.plans.association import mine_rules, rules_report_frame

COLS = ["qe_i57", "qe_i30", "qe_i56"]
SCHEMA = "qe_i57 string, qe_i30 string, qe_i56 string"


def brute_force(rows, min_support, min_conf):
    tx = [sorted(f"{c.upper()}_{v}" for c, v in zip(COLS, r)) for r in rows
          if all(v is not None for v in r)]
    n = len(tx)
    counts = {}
    for t in tx:
        for k in range(1, len(t) + 1):
            for s in itertools.combinations(t, k):
                counts[s] = counts.get(s, 0) + 1
    frequent = {s: c for s, c in counts.items() if c / n >= min_support}
    rules = {}
    for s, c in frequent.items():
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                b = tuple(x for x in s if x not in a)
                conf = (c / n) / (frequent[a] / n)
                if conf >= min_conf:
                    rules[(a, b)] = (c / n, conf, conf / (frequent[b] / n))
    return frequent, rules


def _random_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        base = rng.choice("123456")
        rows.append(tuple(base if rng.random() < 0.6 else rng.choice(["1", "6", " 6", None])
                          for _ in COLS))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_rules_match_brute_force(spark, seed):
    rows = _random_rows(seed, 400)
    df = spark.createDataFrame(rows, SCHEMA)
    freq, expected = brute_force(rows, 0.05, 0.3)
    itemsets = frequent_itemsets(transactions(df, COLS), 0.05)
    got_sets = {tuple(r["items"]): r["n_rows"] for r in itemsets.collect()}
    assert got_sets == freq
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["support"], r["confidence"], r["lift"])
           for r in mine_rules(df, COLS, 0.05, 0.3).collect()}
    assert set(got) == set(expected)
    assert any(len(b) > 1 for _, b in got)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_grouped_itemsets_match_per_group_brute_force(spark):
    rows = [(g,) + r for g, seed in [(1, 3), (2, 4)] for r in _random_rows(seed, 200)]
    df = spark.createDataFrame(rows, "g int, " + SCHEMA)
    tx = transactions(df, COLS, keep=["g"])
    got = {}
    for r in grouped_frequent_itemsets(tx, ["g"], 0.1).collect():
        got.setdefault(r["g"], {})[tuple(r["items"])] = r["n_rows"]
    for g in (1, 2):
        freq, _ = brute_force([r[1:] for r in rows if r[0] == g], 0.1, 1.0)
        assert got[g] == freq


def golden_rows():
    """Rows made up for the test whose rules match a known four-rule report."""
    groups = [(("6", "6", "6"), 2059), (("6", "6", None), 377), (("6", None, "6"), 495),
              ((None, "6", "6"), 1060), (("6", None, None), 400), ((None, "6", None), 540),
              ((None, None, "6"), 642), ((None, None, None), 3784)]
    rows = []
    for pattern, count in groups:
        for i in range(count):
            x = str(1 + i % 5)
            rows.append(tuple(v if v is not None else x for v in pattern))
    return rows  # columns: qe_i30, qe_i56, qe_i57


def test_golden_report(spark):
    df = spark.createDataFrame(golden_rows(), "qe_i30 string, qe_i56 string, qe_i57 string")
    report = rules_report_frame(mine_rules(df, COLS, 0.25, 0.7))
    got = [tuple(r) for r in report.collect()]
    assert got == [
        ("QE_I56_6", "QE_I57_6", "33.33%", "77.28%", "1.699"),
        ("QE_I30_6", "QE_I57_6", "27.30%", "76.67%", "1.686"),
        ("QE_I57_6", "QE_I56_6", "33.33%", "73.28%", "1.699"),
        ("QE_I30_6", "QE_I56_6", "26.03%", "73.13%", "1.695"),
    ]


def test_support_threshold_is_exact(spark):
    rows = [("9", "1", "1")] * 7 + [("1", "1", "1")] * 93
    df = spark.createDataFrame(rows, SCHEMA)
    items = {tuple(r["items"]) for r in frequent_itemsets(transactions(df, COLS), 0.07).collect()}
    assert ("QE_I57_9",) in items


def test_identical_rows_give_twelve_rules(spark):
    df = spark.createDataFrame([("1", "2", "3")] * 10, SCHEMA)
    rules = mine_rules(df, COLS, 0.5, 0.5).collect()
    assert len(rules) == 12
    for r in rules:
        assert r["confidence"] == 1 and r["lift"] == 1 and r["conviction"] is None
        assert list(r["antecedents"]) == sorted(r["antecedents"])


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], SCHEMA)
    rules = mine_rules(df, COLS)
    assert rules.count() == 0
    assert rules.columns[:2] == ["antecedents", "consequents"]
    assert rules_report_frame(rules).columns == ["antecedents", "consequents", "support",
                                                 "confidence", "lift"]


def test_no_frequent_itemset(spark):
    df = spark.createDataFrame(golden_rows(), "qe_i30 string, qe_i56 string, qe_i57 string")
    assert mine_rules(df, COLS, 0.9, 0.5).count() == 0


def test_rules_on_grouped_itemsets(spark):
    df = spark.createDataFrame([(1, "1", "2", "3")] * 4 + [(2, "1", "2", "4")] * 4,
                               "g int, " + SCHEMA)
    sets = grouped_frequent_itemsets(transactions(df, COLS, keep=["g"]), ["g"], 0.5)
    rules = association_rules(sets, 0.5, group_cols=["g"])
    assert rules.where("g = 1").count() == 12 and rules.where("g = 2").count() == 12


def test_rule_exactly_at_the_confidence_threshold_stays(spark):
    from cohortlens.operators.rules import association_rules
    sets = [(["a"], 1, 810, 810 / 1190), (["b"], 1, 900, 900 / 1190), (["a", "b"], 2, 567, 567 / 1190)]
    itemsets = spark.createDataFrame(sets, "items array<string>, length int, n_rows long, support double")
    got = association_rules(itemsets, 0.7).select("antecedents", "confidence").collect()
    assert [(r.antecedents, r.confidence) for r in got] == [(["a"], 0.7)]
