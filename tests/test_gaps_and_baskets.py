"""Entry gaps against a dummy-variable regression, and mixed baskets against counting."""

import itertools
from datetime import datetime

import numpy as np
import pytest

from cohortlens.plans.association import mixed_basket_rules

OLD, NEW = datetime(2022, 1, 10), datetime(2022, 3, 1)


def _save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_mixed_baskets_match_counting(spark, tmp_path):
    rng = np.random.default_rng(5)
    answers = [(int(rng.integers(1, 5)), *(str(v) if v else None for v in rng.choice([0, 5, 5, 5, 6], 3))) for _ in range(300)]
    _save(spark, tmp_path, "perception_answers", answers, "co_curso long, qe_i57 string, qe_i30 string, qe_i56 string")
    _save(spark, tmp_path, "course_catalog", [(1, 1), (2, 0), (3, 1)], "co_curso long, co_modalidade int")
    baskets = [frozenset([f"QE_I57_{a}", f"QE_I30_{b}", f"QE_I56_{c}"] + ["CO_MODALIDADE"] * (k != 2))
               for k, a, b, c in answers if k != 4 and None not in (a, b, c)]
    n = len(baskets)
    count = lambda items: sum(set(items) <= b for b in baskets)
    items = sorted(set().union(*baskets))
    expected = {}
    for size in (2, 3, 4):
        for union in itertools.combinations(items, size):
            both = count(union)
            if both / n < 0.1:
                continue
            for k in range(1, size):
                for left in itertools.combinations(union, k):
                    right = tuple(i for i in union if i not in left)
                    a, c, s = count(left) / n, count(right) / n, both / n
                    if both / count(left) >= 0.5:
                        spread = max(s * (1 - a), a * (c - s))
                        expected[left, right] = (s / a / c, (s - a * c) / spread if spread else 0, s / (a + c - s),
                                                 (s / a - c) / (1 - c) if c < 1 else 0, (s / a + s / c) / 2)
    got = {(tuple(r.antecedents), tuple(r.consequents)): (r.lift, r.zhangs_metric, r.jaccard, r.certainty, r.kulczynski)
           for r in mixed_basket_rules(spark, str(tmp_path)).collect()}
    assert got.keys() == expected.keys() and ("CO_MODALIDADE",) in {k[1] for k in got}
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
