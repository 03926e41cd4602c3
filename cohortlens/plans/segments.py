"""Which courses resemble each other: k-means and PCA on the segmentation matrix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.formatting import cluster_name, format_percent, round_half_even
from cohortlens.operators.matrix import CourseMatrix
from cohortlens.operators.segmentation import (best_kmeans_per_k, fit_pca, fit_vectors, kmeans_fits,
                                               nearest_centre, numbered_clusters, persisted, points_of,
                                               project, standardize)
from cohortlens.plans.features import load_segmentation_matrix

KEY = "co_curso"


@dataclass
class Segments:
    matrix: CourseMatrix
    standardized: CourseMatrix
    courses: DataFrame            # co_curso, cluster, cluster_name, pc1, pc2
    profile: DataFrame            # per cluster, unscaled feature means rounded
    explained: DataFrame          # component, ratio, ratio_text
    cost: float


def cluster_profile_of(matrix: CourseMatrix, labels: DataFrame, cluster: str = "cluster"
                       ) -> DataFrame:
    """Per cluster, the mean of each unscaled feature, rounded half-to-even to 2 places."""
    names = matrix.feature_names(include_label=True)
    flat = matrix.flatten(include_label=True, positional=True).join(
        labels.select(matrix.key, cluster), matrix.key)
    means = flat.groupBy(cluster).agg(*[round_half_even(F.avg(f"_f{i}"), 2).alias(f"_f{i}")
                                        for i in range(len(names))])
    cols = [F.col(cluster)]
    i = 0
    for c in matrix.feature_columns(include_label=True):
        if c in matrix.maps:
            mf = matrix.maps[c]
            entries = [x for j, v in enumerate(mf.domain) for x in (F.lit(v), F.col(f"_f{i + j}"))]
            i += len(mf.domain)
            cols.append((F.create_map(*entries) if entries
                         else F.create_map().cast("map<string,double>")).alias(c))
        else:
            cols.append(F.col(f"_f{i}").alias(c))
            i += 1
    return means.select(*cols)


def transpose_profile(matrix: CourseMatrix, profile: DataFrame, k: int,
                      cluster: str = "cluster") -> DataFrame:
    """Features as rows, clusters 0..k-1 as columns (NULL for an empty cluster)."""
    as_matrix = CourseMatrix(profile, cluster, None, matrix.maps)
    names = as_matrix.feature_names(include_label=True)
    flat = as_matrix.flatten(include_label=True, positional=True)
    positional = [f"_f{i}" for i in range(len(names))]
    long = flat.unpivot([cluster], positional, "slot", "value")
    label = F.create_map(*[x for p, n in zip(positional, names) for x in (F.lit(p), F.lit(n))])
    long = long.select(cluster, F.try_element_at(label, F.col("slot")).alias("feature"), "value")
    wide = long.groupBy("feature").pivot(cluster, list(range(k))).agg(F.first("value"))
    return wide.select("feature", *[F.col(str(i)).alias(f"cluster_{i}") for i in range(k)])


def explained_variance_frame(spark: SparkSession, ratios: list[float]) -> DataFrame:
    df = spark.createDataFrame([(i + 1, float(r)) for i, r in enumerate(ratios)],
                               "component int, ratio double")
    return df.withColumn("ratio_text", format_percent("ratio", 1))


def segment_courses(matrix: CourseMatrix, k: int = 3, seed: int = 42, starts: int = 10
                    ) -> Segments:
    """Standardise, cluster (best of ``starts``), project on two components, profile."""
    spark = matrix.df.sparkSession
    base = matrix.with_df(persisted(matrix.df))
    std = standardize(base)
    vectors = fit_vectors(std)
    clustering = best_kmeans_per_k(points_of(vectors, KEY), [k], seed, starts).get(k)
    projection = fit_pca(vectors, 2)
    scored = persisted(project(projection, vectors, ["pc1", "pc2"])
                       .withColumn("raw_cluster", nearest_centre(clustering, vector_to_array("features"))))
    courses = scored.withColumn("cluster", numbered_clusters(scored, KEY)).select(KEY, "cluster", cluster_name("cluster").alias("cluster_name"),
                             "pc1", "pc2")
    profile = cluster_profile_of(base, courses)
    explained = explained_variance_frame(spark, projection.explained if projection else [])
    return Segments(base, std, courses, profile, explained, clustering.cost if clustering else 0.0)


def _kmeans_labels(std: CourseMatrix, k: int, seed: int = 42) -> DataFrame:
    vectors = fit_vectors(std)
    clustering = best_kmeans_per_k(points_of(vectors, KEY), [k], seed).get(k)
    assigned = vectors.withColumn("raw_cluster", nearest_centre(clustering, vector_to_array("features")))
    cluster = numbered_clusters(assigned, KEY)
    return assigned.select(KEY, cluster.alias("cluster"))


# ---------------------------------------------------------------- jobs

def course_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation matrix standardised to mean 0 and population sd 1."""
    return standardize(load_segmentation_matrix(spark, data_dir)).df


def kmeans_course_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """K-means cluster of every course, best of ten seeded starts."""
    std = standardize(load_segmentation_matrix(spark, data_dir))
    labels = _kmeans_labels(std, k)
    return labels.select(KEY, "cluster", cluster_name("cluster").alias("cluster_name"))


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Unscaled feature means per course cluster, rounded to two decimals."""
    matrix = load_segmentation_matrix(spark, data_dir)
    matrix = matrix.with_df(persisted(matrix.df))
    labels = _kmeans_labels(standardize(matrix), k)
    return cluster_profile_of(matrix, labels)


def cluster_profile_transposed(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster profile with features as rows and clusters as columns."""
    matrix = load_segmentation_matrix(spark, data_dir)
    matrix = matrix.with_df(persisted(matrix.df))
    labels = _kmeans_labels(standardize(matrix), k)
    return transpose_profile(matrix, cluster_profile_of(matrix, labels), k)


def pca_course_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each course on the first two principal components."""
    std = standardize(load_segmentation_matrix(spark, data_dir))
    vectors = fit_vectors(std)
    return project(fit_pca(vectors, 2), vectors, ["pc1", "pc2"]).select(KEY, "pc1", "pc2")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance explained by the first two components, with display text."""
    std = standardize(load_segmentation_matrix(spark, data_dir))
    projection = fit_pca(fit_vectors(std), 2)
    return explained_variance_frame(spark, projection.explained if projection else [])


def course_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster and 2-D projection of every course."""
    return segment_courses(load_segmentation_matrix(spark, data_dir), k).courses


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, ks: range = range(2, 9)) -> DataFrame:
    """Within-cluster sum of squares of the best partition for each k."""
    std = standardize(load_segmentation_matrix(spark, data_dir))
    best = best_kmeans_per_k(points_of(fit_vectors(std), KEY), list(ks))
    rows = [(k, best[k].cost) for k in best]
    return spark.createDataFrame(rows, "k int, cost double")


def kmeans_restart_spread(spark: SparkSession, data_dir: str, ks: range = range(2, 9),
                          starts: int = 10) -> DataFrame:
    """Cost of every seeded k-means start for each k, to judge whether the starts suffice.

    One row per (k, seed): the start's within-cluster sum of squares, its rank
    among the starts of that k (1 = lowest cost, ties to the smaller seed),
    its relative gap to the best start, and whether it is the start the
    clustering jobs keep. When several starts share the best cost, more
    starts would rarely find a better partition. The fits run distributed
    over the course vectors; only their k x starts costs reach the driver.
    """
    std = standardize(load_segmentation_matrix(spark, data_dir))
    fits = kmeans_fits(points_of(fit_vectors(std), KEY), list(ks), starts=starts)
    rows = [(k, c.seed, float(c.cost)) for k, c in fits]
    costs = spark.createDataFrame(rows, "k int, seed int, cost double")
    by_k = Window.partitionBy("k")
    rank = F.row_number().over(by_k.orderBy("cost", "seed"))
    best = F.min("cost").over(by_k)
    gap = F.when(best > 0, (F.col("cost") - best) / best).otherwise(F.lit(0.0))
    return (costs.select("k", "seed", "cost", rank.alias("rank"),
                         gap.alias("gap_to_best"))
            .withColumn("is_best", F.col("rank") == 1))
