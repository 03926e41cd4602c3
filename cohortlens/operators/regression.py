"""Regression on a course matrix: split, fits, metrics, trend line and band."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.matrix import CourseMatrix

HASH_BUCKET_BITS = 16
#: Rows that are resampled in one task, on average.
RESAMPLED_ROWS = 4096


# ---------------------------------------------------------------- split

def _split_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def exact_split(df: DataFrame, key: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Adds ``is_test``: exactly ``ceil(test_fraction * n)`` rows are test rows.

    Rows are ordered by a seeded hash of the key (ties by key), and the first
    ones are the test set, so the split depends on the seed and the keys only,
    never on partitioning or row order. The cut is found from a histogram
    of the hash's top bits (a bounded number of buckets) and an ordering of
    the one bucket that holds the boundary; nothing gathers all rows in one
    task.
    """
    shift = 64 - HASH_BUCKET_BITS
    h = _split_hash(key, seed)
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", shift))
    counts = sorted((r["_b"], r["count"]) for r in hashed.groupBy("_b").count().collect())
    n = sum(c for _, c in counts)
    k = math.ceil(test_fraction * n) if n else 0
    if k <= 0:
        return hashed.withColumn("is_test", F.lit(False)).drop("_h", "_b")
    if k >= n:
        return hashed.withColumn("is_test", F.lit(True)).drop("_h", "_b")
    before = 0
    for bucket, count in counts:
        if before + count >= k:
            break
        before += count
    need = k - before
    edge = (hashed.where(F.col("_b") == bucket).select("_h", key)
            .orderBy("_h", key).take(need))[-1]
    h_cut, key_cut = edge["_h"], edge[key]
    is_test = (F.col("_h") < F.lit(h_cut)) | ((F.col("_h") == F.lit(h_cut))
                                              & (F.col(key) <= F.lit(key_cut)))
    return hashed.withColumn("is_test", is_test).drop("_h", "_b")


def split_sizes(n: int, test_fraction: float = 0.2) -> tuple[int, int]:
    n_test = math.ceil(test_fraction * n) if n else 0
    return n - n_test, n_test


# ---------------------------------------------------------------- design

def with_features(matrix: CourseMatrix, column: str = "features") -> DataFrame:
    """Key, label and a dense feature vector built JVM-side from the columns."""
    exprs = [e.cast("double") for _, e in matrix.flat_features()]
    return matrix.df.select(matrix.key, F.col(matrix.label).cast("double").alias("label"),
                            array_to_vector(F.array(*exprs)).alias(column))


def fit_linear(train: DataFrame):
    """Unregularised least squares with intercept (normal equations)."""
    return LinearRegression(featuresCol="features", labelCol="label", regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, solver="auto",
                            standardization=False).fit(train)


def fit_forest(train: DataFrame, num_trees: int = 100, max_depth: int = 10, seed: int = 42,
               max_bins: int = 32):
    """Bootstrapped regression trees, every feature tried at each split."""
    return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees,
                                 maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                 featureSubsetStrategy="all", subsamplingRate=1.0,
                                 bootstrap=True, cacheNodeIds=True, maxMemoryInMB=1024).fit(train)


# ---------------------------------------------------------------- metrics

def regression_metrics(pred: DataFrame, label: str = "nt_ger",
                       prediction: str = "prediction") -> DataFrame:
    """One row: n, r2 and rmse of ``prediction`` against ``label``.

    r2 = 1 - SSres/SStot; with SStot 0 it is 1 for a perfect fit and 0
    otherwise; with fewer than two rows it is NULL.
    """
    y, p = F.col(label), F.col(prediction)
    stats = pred.agg(F.count(F.lit(1)).alias("n"),
                     F.sum((y - p) * (y - p)).alias("ss_res"),
                     (F.var_pop(y) * F.count(y)).alias("ss_tot"))
    n, ss_res, ss_tot = F.col("n"), F.col("ss_res"), F.col("ss_tot")
    r2 = (F.when(n < 2, F.lit(None))
          .when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - ss_res / ss_tot))
    rmse = F.when(n > 0, F.sqrt(ss_res / n))
    return stats.select(n.cast("long").alias("n"), r2.cast("double").alias("r2"),
                        rmse.cast("double").alias("rmse"))


# ---------------------------------------------------------------- trend line and band

def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: OLS slope and intercept of y on x, n, x_min and x_max."""
    return df.agg(F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                  F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                  F.count(F.lit(1)).cast("long").alias("n"),
                  F.min(x).cast("double").alias("x_min"),
                  F.max(x).cast("double").alias("x_max"))


def share_of_draws(bucket: int, bounds: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """How many of each replicate's draws fall into one bucket of the rows.

    Bucket i holds rows ``bounds[i]`` to ``bounds[i + 1]``, and a replicate draws as many rows
    as there are. The buckets are halved again and again; how the draws divide between two
    halves is binomial and seeded by the halves alone, so every task that asks gets the same
    answer, and all buckets together get each draw once.
    """
    low, high = 0, len(bounds) - 1
    draws = np.full(replicates, bounds[-1] - bounds[0])
    while high - low > 1:
        middle = (low + high) // 2
        rows = max(1, bounds[high] - bounds[low])
        left = np.random.default_rng([seed, low, high]).binomial(draws, (bounds[middle] - bounds[low]) / rows)
        if bucket < middle:
            high, draws = middle, left
        else:
            low, draws = middle, draws - left
    return draws


def resampled_sums(df: DataFrame, key: str, x: str, y: str, replicates: int, seed: int) -> DataFrame:
    """(rep, sw, sx, sy, sxx, sxy): sums over each resample of the rows, drawn with replacement.

    Every replicate has exactly as many draws as there are rows with both values. The rows are
    dealt into buckets by ``key``, which identifies a row; each bucket draws its share and sends
    one line of sums a replicate. The draws don't depend on how the input is partitioned.
    """
    rows = df.select(F.xxhash64(key).alias("h"), F.col(x).cast("double").alias("x"),
                     F.col(y).cast("double").alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    buckets = max(1, rows.count() // RESAMPLED_ROWS)
    rows = rows.withColumn("bucket", F.pmod("h", F.lit(buckets)).cast("int"))
    size = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").count().collect():  # one number for thousands of rows
        size[r["bucket"]] = r["count"]
    bounds = np.concatenate([[0], np.cumsum(size)])

    def draw(table: pa.Table) -> pa.Table:
        h, xs, ys = (table.column(c).to_numpy() for c in ("h", "x", "y"))
        order = np.lexsort((ys, xs, h))
        xs, ys = xs[order], ys[order]
        bucket = table.column("bucket")[0].as_py()
        draws = share_of_draws(bucket, bounds, replicates, seed)
        times = np.random.default_rng([seed, bucket]).multinomial(draws, np.full(len(xs), 1 / len(xs)))
        sums = times @ np.column_stack([np.ones(len(xs)), xs, ys, xs * xs, xs * ys])
        return pa.table({"rep": pa.array(np.arange(replicates), pa.int32())}
                        | {c: pa.array(v) for c, v in zip(("sw", "sx", "sy", "sxx", "sxy"), sums.T)})

    parts = rows.groupBy("bucket").applyInArrow(draw, "rep int, sw double, sx double, sy double, sxx double, sxy double")
    return parts.groupBy("rep").agg(*[F.sum(c).alias(c) for c in ("sw", "sx", "sy", "sxx", "sxy")])


def bootstrap_band(df: DataFrame, key: str, x: str, y: str, grid_points: int = 100,
                   replicates: int = 1000, seed: int = 42, level: float = 0.95) -> DataFrame:
    """Percentile band of resampled least-squares lines on an even grid of x.

    The rows are resampled with replacement, as many as there are. Each replicate's
    line comes from its sums; the band is the exact percentile of the replicate
    predictions at each grid point.
    """
    line = trend_line(df, x, y).first()
    lo_q, hi_q = (1 - level) / 2, 1 - (1 - level) / 2
    spark = df.sparkSession
    schema = "grid_index int, x double, fit double, lower double, upper double"
    if line["n"] == 0 or line["x_min"] is None:
        return spark.createDataFrame([], schema)
    x_min, x_max = line["x_min"], line["x_max"]
    step = (x_max - x_min) / (grid_points - 1) if grid_points > 1 else 0.0
    sums = resampled_sums(df, key, x, y, replicates, seed)
    denom = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom > 1e-12 * F.col("sw") * F.col("sxx"),
                   (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    fits = sums.select("rep", slope.alias("b"), "sw", "sx", "sy") \
        .select("rep", "b", ((F.col("sy") - F.col("b") * F.col("sx")) / F.col("sw")).alias("a"))
    grid = fits.select("a", "b", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("g"))
    gx = F.lit(x_min) + F.col("g").cast("double") * F.lit(step)
    preds = grid.select(F.col("g").cast("int").alias("grid_index"), gx.alias("x"),
                        (F.col("a") + F.col("b") * gx).alias("p"))
    band = preds.groupBy("grid_index", "x").agg(
        F.percentile("p", F.lit(lo_q)).alias("lower"), F.percentile("p", F.lit(hi_q)).alias("upper"))
    slope0, icept0 = line["slope"], line["intercept"]
    fit = (F.lit(icept0) + F.lit(slope0) * F.col("x")) if slope0 is not None else F.lit(None)
    fit = fit.cast("double")
    # The full-data line lies inside the band; clamp the rare grid point where
    # replicate noise leaves it just outside.
    return band.select("grid_index", "x", fit.alias("fit"),
                       F.least("lower", fit).alias("lower"), F.greatest("upper", fit).alias("upper"))
