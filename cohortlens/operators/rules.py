"""Frequent itemsets and association rules over answer transactions.

A transaction is the sorted array of ``<COLUMN>_<raw value>`` items of one
complete respondent row. Itemsets are mined exactly:

* ungrouped, with MLlib's parallel FP-growth, mined at a support slightly
  below the requested one and then filtered on exact counts (FP-growth's
  own threshold is ``ceil(support * n)``, which float rounding can push one
  count too high);
* grouped (one mining per subject area, say), by counting every subset of
  each transaction per (group, itemset) in one partial/final aggregation.
  A transaction of m items has 2^m - 1 subsets, so this path is for few
  columns.

Rules split each frequent itemset into two non-empty sides (multi-item
consequents included) and look both sides up in the itemset table with
equi-joins; the itemset table is small and AQE broadcasts it when its
measured size allows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import work_dir

ITEMSET_SCHEMA = "items array<string>, length int, n_rows bigint, support double"
RULE_COLUMNS = ["antecedents", "consequents", "antecedent_support", "consequent_support",
                "support", "confidence", "lift", "leverage", "conviction"]


def item(column: str, value: Column | None = None) -> Column:
    """The item ``<COLUMN>_<value>``: column name upper-cased, value untouched."""
    v = F.col(column) if value is None else value
    return F.concat(F.lit(column.upper() + "_"), v.cast("string"))


def transactions(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One sorted item array per row with no NULL in ``columns``; repeats kept."""
    keep = keep or []
    complete = df.dropna(how="any", subset=columns)
    return complete.select(*keep, F.array_sort(F.array(*[item(c) for c in columns])).alias("items"))


def _exact_filter(counts: DataFrame, n: Column, min_support: float) -> DataFrame:
    support = (F.col("n_rows") / n).cast("double")
    return (counts.withColumn("support", support)
            .where(F.col("support") >= F.lit(min_support))
            .withColumn("length", F.size("items").cast("int")))


def frequent_itemsets(tx: DataFrame, min_support: float, items_col: str = "items") -> DataFrame:
    """Every itemset whose count over ``n`` transactions is at least ``min_support``.

    Columns: items (sorted), length, n_rows, support. The result is small
    and is checkpointed to the session's checkpoint folder, so the
    transactions are read by FP-growth's passes only and later jobs on the
    itemsets do not repeat the mining.
    """
    tx = tx.select(F.col(items_col).alias("items")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = tx.count()
        spark = tx.sparkSession
        work_dir(spark)
        if n == 0:
            return spark.createDataFrame([], ITEMSET_SCHEMA)
        mining_support = max(min_support - 0.5 / n, 0.5 / n)
        model = FPGrowth(itemsCol="items", minSupport=mining_support, minConfidence=1.0).fit(tx)
        counts = model.freqItemsets.select(F.array_sort("items").alias("items"),
                                           F.col("freq").cast("long").alias("n_rows"))
        out = _exact_filter(counts, F.lit(n), min_support)
        return out.select("items", "length", "n_rows", "support").checkpoint(eager=True)
    finally:
        tx.unpersist()


def grouped_frequent_itemsets(tx: DataFrame, group_cols: list[str], min_support: float,
                              items_col: str = "items", weight: str | None = None) -> DataFrame:
    """Frequent itemsets mined separately within each group, exactly.

    ``weight`` names a column saying how many equal transactions a row stands for.

    Support is measured over the group's own transactions, whose number is
    kept as ``n_transactions``. Each transaction
    emits all its non-empty subsets plus the empty one (which counts the
    group's transactions); partial aggregation keeps the shuffle to distinct
    (group, itemset) pairs per task.
    """
    times = F.col(weight) if weight else F.lit(1)
    sized = tx.select(*group_cols, times.cast("long").alias("times"), F.col(items_col).alias("items"))
    subsets = F.expr(
        "transform(sequence(0, cast(pow(2, size(items)) as int) - 1), "
        "m -> filter(items, (x, i) -> ((m >> i) & 1) = 1))")
    exploded = sized.select(*group_cols, "times", F.explode(subsets).alias("items"))
    counts = exploded.groupBy(*group_cols, "items").agg(F.sum("times").alias("n_rows"))
    totals = counts.where(F.size("items") == 0).select(
        *group_cols, F.col("n_rows").alias("n_transactions"))
    joined = counts.where(F.size("items") > 0).join(totals, group_cols)
    out = _exact_filter(joined, F.col("n_transactions"), min_support)
    return out.select(*group_cols, "items", "length", "n_rows", "support", "n_transactions")


def association_rules(itemsets: DataFrame, min_confidence: float,
                      group_cols: list[str] | None = None) -> DataFrame:
    """All rules X -> Y from frequent itemsets, with the usual metrics.

    With a, c and s the supports of X, Y and X u Y: confidence s/a, lift
    confidence/c, leverage s - a c, conviction (1-c)/(1-confidence), NULL
    when the confidence is 1. Sides are sorted arrays.
    """
    group_cols = group_cols or []
    sets = itemsets.where(F.col("length") >= 2)
    splits = F.expr("sequence(1, cast(pow(2, length) as int) - 2)")
    masked = sets.select(*group_cols, "items", F.col("support").alias("support"),
                         F.col("n_rows").alias("n_union"), F.explode(splits).alias("mask"))
    sides = masked.select(
        *group_cols, "support", "n_union",
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequents"))
    lookup = itemsets.select(*group_cols, "items", "support", "n_rows")
    a = lookup.select(*group_cols, F.col("items").alias("antecedents"),
                      F.col("support").alias("antecedent_support"), F.col("n_rows").alias("n_a"))
    c = lookup.select(*group_cols, F.col("items").alias("consequents"),
                      F.col("support").alias("consequent_support"))
    rules = sides.join(a, [*group_cols, "antecedents"]).join(c, [*group_cols, "consequents"])
    confidence = F.col("n_union") / F.col("n_a")  # of whole numbers, so a rule at the threshold stays
    rules = rules.withColumn("confidence", confidence)
    rules = rules.where(F.col("confidence") >= F.lit(min_confidence))
    lift = F.col("confidence") / F.col("consequent_support")
    leverage = F.col("support") - F.col("antecedent_support") * F.col("consequent_support")
    conviction = F.when(F.col("n_union") < F.col("n_a"),
                        (1 - F.col("consequent_support")) / (1 - F.col("confidence")))
    return rules.select(*group_cols, "antecedents", "consequents", "antecedent_support",
                        "consequent_support", "support", "confidence",
                        lift.alias("lift"), leverage.alias("leverage"),
                        conviction.cast(T.DoubleType()).alias("conviction"))


def with_all_metrics(rules: DataFrame) -> DataFrame:
    """Add representativity and Zhang's, Jaccard, certainty and Kulczynski metrics to rules.

    Every row counted is complete, so representativity is 1. Zhang's metric and the
    certainty are 0 where their divisor is.
    """
    a, c, s = F.col("antecedent_support"), F.col("consequent_support"), F.col("support")
    spread = F.greatest(s * (1 - a), a * (c - s))
    return rules.withColumns({
        "representativity": F.lit(1.0),
        "zhangs_metric": F.when(spread == 0, 0.0).otherwise(F.col("leverage") / spread),
        "jaccard": s / (a + c - s),
        "certainty": F.when(c == 1, 0.0).otherwise((F.col("confidence") - c) / (1 - c)),
        "kulczynski": (s / a + s / c) / 2})


def order_by_lift(rules: DataFrame) -> DataFrame:
    return rules.orderBy(F.desc("lift"), "antecedents", "consequents")
