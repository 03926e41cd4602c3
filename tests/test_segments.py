"""Standardisation, k-means, PCA and cluster profiles."""

import numpy as np
import pytest

from cohortlens.operators import segmentation
from cohortlens.operators.matrix import CourseMatrix, MapFeature
from cohortlens.operators.segmentation import (best_kmeans_per_k, feature_vectors, fit_pca, kmeans_fits,
                                               nearest_centre, numbered_clusters, points_of, standardize)
from cohortlens.plans import segments
from cohortlens.sources.tables import SCHEMAS


def test_standardize_hand_case(spark):
    df = spark.createDataFrame([(1, 1.0, {"a": 5.0}), (2, 2.0, {"a": 5.0}), (3, 3.0, {"a": 5.0})],
                               "co_curso long, nt_ger double, s_shares map<string,double>")
    m = CourseMatrix(df, "co_curso", "nt_ger", {"s_shares": MapFeature("s_shares", "s", ["a"])})
    rows = {r["co_curso"]: r for r in standardize(m).df.collect()}
    assert [rows[i]["nt_ger"] for i in (1, 2, 3)] == pytest.approx([-1.224745, 0, 1.224745], abs=1e-6)
    assert all(rows[i]["s_shares"] == {"a": 0.0} for i in (1, 2, 3))


def _blobs(spark, seed=0):
    rng = np.random.default_rng(seed)
    centres = [(0, 0), (10, 0), (0, 10), (10, 10)]
    rows, key = [], 0
    for cx, cy in centres:
        for _ in range(25):
            key += 1
            rows.append((key, float(cx + rng.normal(scale=0.5)), float(cy + rng.normal(scale=0.5))))
    df = spark.createDataFrame(rows, "co_curso long, nt_ger double, x double")
    return CourseMatrix(df, "co_curso", "nt_ger", {})


def test_kmeans_recovers_blobs_numbered_by_smallest_key(spark):
    m = _blobs(spark)
    vectors = feature_vectors(m)
    points = points_of(vectors, "co_curso")
    best = best_kmeans_per_k(points, [4])[4]
    assigned = points.withColumn("raw_cluster", nearest_centre(best))
    labelled = assigned.select("key", numbered_clusters(assigned, "key").alias("c"))
    got = {r["key"]: r["c"] for r in labelled.collect()}
    # blob i holds keys 25 i + 1 .. 25 i + 25, so its cluster id is i
    for key, c in got.items():
        assert c == (key - 1) // 25
    cost = 0.0
    for r in assigned.collect():
        d = [np.linalg.norm(np.array(r["v"]) - c) for c in best.centres]
        assert int(np.argmin(d)) == r["raw_cluster"]
        cost += min(d) ** 2
    assert best.cost == pytest.approx(cost)


def test_fits_together_equal_fits_alone_and_one_by_one(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, (400, 5)) + rng.integers(0, 3, (400, 1))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "key long, v array<double>")
    fits = kmeans_fits(points.repartition(6), [2, 5], starts=4)
    assert [(k, c.seed) for k, c in fits] == [(k, 42 + i) for k in (2, 5) for i in range(4)]
    alone = kmeans_fits(points.coalesce(1), [5], starts=4)
    assert [c.cost for _, c in fits[4:]] == pytest.approx([c.cost for _, c in alone])
    for k, fit in fits:
        # a finished fit is a fixed point of assigning and averaging
        near = ((x[:, None] - fit.centres[None]) ** 2).sum(2)
        assert fit.cost == pytest.approx(near.min(1).sum())
        for j in range(k):
            assert np.linalg.norm(x[near.argmin(1) == j].mean(0) - fit.centres[j]) < 1e-3
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "key long, v array<double>")
    assert [(len(c.centres), c.cost) for _, c in kmeans_fits(same, [3], starts=2)] == [(1, 0.0)] * 2


def test_passes_over_many_rows_use_several_tasks(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(0, 1, (3 * segmentation.FIT_ROWS, 2))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "key long, v array<double>").coalesce(1)
    blocks = segmentation.in_blocks(points)
    assert blocks.rdd.getNumPartitions() == 3
    read = [np.frombuffer(r["v"]).reshape(-1, 2) for r in blocks.collect()]
    assert np.array_equal(np.unique(np.concatenate(read), axis=0), np.unique(x, axis=0))


def test_costs_are_no_higher_than_those_of_separate_fits(spark, small_dir):
    from pyspark.ml.clustering import KMeans
    std = standardize(segments.load_segmentation_matrix(spark, small_dir))
    vectors = feature_vectors(std).coalesce(1).cache()
    best = best_kmeans_per_k(points_of(vectors, "co_curso"), [3, 4])
    for k in (3, 4):
        other = min(KMeans(k=k, seed=s, maxIter=100).fit(vectors).summary.trainingCost for s in range(42, 47))
        assert best[k].cost <= 1.05 * other


@pytest.mark.parametrize("job", [
    segments.kmeans_course_clusters, segments.course_segments, segments.cluster_profile, segments.cluster_profile_transposed,
    segments.kmeans_cost_by_k, segments.kmeans_restart_spread, segments.pca_course_projection, segments.pca_explained_variance])
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_pca_matches_eigh(spark):
    rng = np.random.default_rng(5)
    n = 200
    a = rng.normal(size=n)
    b = 0.6 * a + 0.8 * rng.normal(size=n)
    c = rng.normal(size=n)
    df = spark.createDataFrame([(i, float(a[i]), float(b[i]), float(c[i])) for i in range(n)],
                               "co_curso long, nt_ger double, b double, c double")
    std = standardize(CourseMatrix(df, "co_curso", "nt_ger", {}))
    proj = fit_pca(feature_vectors(std), 2)
    x = np.column_stack([a, b, c])
    x = (x - x.mean(0)) / x.std(0)
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(vals)[::-1]
    ratios = vals[order] / vals.sum()
    assert proj.explained == pytest.approx(list(ratios[:2]), abs=1e-9)
    pc = proj.model.pc.toArray() * np.array(proj.signs)
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert pc[:, j] == pytest.approx(v, abs=1e-6)


def test_two_features_explained_variance(spark):
    rng = np.random.default_rng(9)
    a = rng.normal(size=500)
    b = 0.5 * a + rng.normal(size=500)
    df = spark.createDataFrame([(i, float(a[i]), float(b[i])) for i in range(500)],
                               "co_curso long, nt_ger double, b double")
    std = standardize(CourseMatrix(df, "co_curso", "nt_ger", {}))
    r = np.corrcoef(a, b)[0, 1]
    assert fit_pca(feature_vectors(std), 2).explained == pytest.approx([(1 + r) / 2, (1 - r) / 2])


def test_course_segments_laws(spark, small_dir):
    seg = segments.segment_courses(segments.load_segmentation_matrix(spark, small_dir), k=3)
    rows = seg.courses.collect()
    assert {r["cluster"] for r in rows} <= {0, 1, 2}
    firsts = {}
    for r in sorted(rows, key=lambda r: r["co_curso"]):
        firsts.setdefault(r["cluster"], r["co_curso"])
    assert sorted(firsts, key=firsts.get) == sorted(firsts)
    assert abs(sum(r["pc1"] for r in rows) / len(rows)) < 1e-6
    assert all(r["cluster_name"] == f"Cluster {r['cluster']}" for r in rows)
    profile = seg.profile.collect()
    assert len(profile) == len(firsts)
    ratios = [r["ratio"] for r in seg.explained.orderBy("component").collect()]
    assert ratios[0] >= ratios[1] and sum(ratios) <= 1


def test_profile_transpose_agrees(spark, small_dir):
    profile = {r["cluster"]: r for r in segments.cluster_profile(spark, small_dir).collect()}
    flipped = {r["feature"]: r for r in segments.cluster_profile_transposed(spark, small_dir).collect()}
    for c, row in profile.items():
        assert flipped["nt_ger"][f"cluster_{c}"] == row["nt_ger"]
        for k, v in row["qe_i15_shares"].items():
            assert flipped[f"qe_i15_{k}"][f"cluster_{c}"] == v


def test_cost_by_k_is_bounded(spark, small_dir):
    costs = {r["k"]: r["cost"] for r in segments.kmeans_cost_by_k(spark, small_dir).collect()}
    assert sorted(costs) == list(range(2, 9))
    std = segments.course_standardized_features(spark, small_dir)
    n = std.count()
    assert all(0 < c <= n * 100 for c in costs.values())


def test_restart_spread_best_matches_cost_by_k(spark, small_dir):
    ks = range(2, 4)
    spread = segments.kmeans_restart_spread(spark, small_dir, ks).collect()
    assert len(spread) == 10 * len(ks)
    best = {r["k"]: r for r in spread if r["is_best"]}
    assert sorted(best) == list(ks)
    costs = {r["k"]: r["cost"] for r in segments.kmeans_cost_by_k(spark, small_dir, ks).collect()}
    for k in ks:
        rows = [r for r in spread if r["k"] == k]
        assert sorted(r["seed"] for r in rows) == list(range(42, 52))
        assert sorted(r["rank"] for r in rows) == list(range(1, 11))
        assert best[k]["cost"] == min(r["cost"] for r in rows) == costs[k]
        assert best[k]["gap_to_best"] == 0.0
        assert all(r["gap_to_best"] >= 0 for r in rows)
