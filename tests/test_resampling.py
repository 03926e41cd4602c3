import numpy as np
import pytest

from cohortlens.operators import regression
from cohortlens.operators.regression import resampled_sums, share_of_draws


def test_buckets_share_every_draw():
    bounds = np.cumsum([0, 5, 0, 1, 900, 40, 0, 54])
    draws = np.array([share_of_draws(b, bounds, 4000, 3) for b in range(7)])
    assert (draws.sum(axis=0) == 1000).all() and (draws >= 0).all()
    assert not draws[[1, 5]].any()
    p = np.diff(bounds) / 1000
    assert draws.mean(axis=1) == pytest.approx(1000 * p, abs=0.7)
    assert draws.var(axis=1) == pytest.approx(1000 * p * (1 - p), rel=0.15, abs=0.01)


def test_resamples_are_exact_and_independent_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(regression, "RESAMPLED_ROWS", 50)
    rng = np.random.default_rng(1)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(3, 1, (700, 2)))]
    df = spark.createDataFrame(rows + [(700, None, 1.0), (701, 1.0, None)], "id long, x double, y double")
    one, many = (resampled_sums(df.repartition(n), "id", "x", "y", 400, 42).orderBy("rep").toPandas() for n in (1, 9))
    assert (one.sw == 700).all() and len(one) == 400
    assert np.allclose(one, many, rtol=1e-12)
    x = np.array([r[1] for r in rows])
    assert one.sx.mean() == pytest.approx(x.sum(), abs=5)
    assert one.sx.std() == pytest.approx(x.std() * 700 ** 0.5, rel=0.15)  # as draws with replacement vary
    assert resampled_sums(df.limit(0), "id", "x", "y", 10, 42).count() == 0
