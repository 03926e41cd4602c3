"""Which answers occur together: itemsets, rules and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.formatting import format_fixed, format_percent
from cohortlens.operators.dedup import latest_version
from cohortlens.operators.rules import (association_rules, frequent_itemsets,
                                        grouped_frequent_itemsets, item, order_by_lift, transactions,
                                        with_all_metrics)
from cohortlens.plans.features import Tables
from cohortlens.session import run_dir
from cohortlens.sources.sinks import write_csv, write_json_records
from cohortlens.sources.tables import SOCIOECONOMIC_COLUMNS

RULE_QUESTIONS = ["qe_i57", "qe_i30", "qe_i56"]


def mine_rules(df: DataFrame, columns: list[str] | None = None, min_support: float = 0.1,
               min_confidence: float = 0.5) -> DataFrame:
    """All association rules among the answers of ``columns``, ordered by lift."""
    columns = columns or RULE_QUESTIONS
    itemsets = frequent_itemsets(transactions(df, columns), min_support)
    return order_by_lift(association_rules(itemsets, min_confidence))


def rules_report_frame(rules: DataFrame) -> DataFrame:
    """Five text columns: sides joined by ', ', percentages and a 3-decimal lift."""
    ordered = rules.orderBy(F.desc("confidence"), F.desc("lift"), "antecedents", "consequents")
    return ordered.select(
        F.array_join("antecedents", ", ").alias("antecedents"),
        F.array_join("consequents", ", ").alias("consequents"),
        format_percent("support", 2).alias("support"),
        format_percent("confidence", 2).alias("confidence"),
        format_fixed("lift", 3).alias("lift"))


# ---------------------------------------------------------------- jobs

def answer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete respondent rows of the three rule questions as item arrays."""
    return transactions(Tables(spark, data_dir).perception_answers, RULE_QUESTIONS,
                        keep=["resp_id"])


def frequent_answer_itemsets(spark: SparkSession, data_dir: str,
                             min_support: float = 0.1) -> DataFrame:
    """Frequent itemsets of the three rule questions, computed exactly."""
    tx = transactions(Tables(spark, data_dir).perception_answers, RULE_QUESTIONS)
    return frequent_itemsets(tx, min_support)


def mine_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules among the three rule questions at support 0.1 and confidence 0.5."""
    return mine_rules(Tables(spark, data_dir).perception_answers)


def rules_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Formatted rules at support 0.25 and confidence 0.7, saved as one CSV file."""
    rules = mine_rules(Tables(spark, data_dir).perception_answers, RULE_QUESTIONS, 0.25, 0.7)
    report = rules_report_frame(rules)
    write_csv(report, out_dir or run_dir(spark, "rules_report"), single_file=True)
    return report


def rules_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rules at support 0.05 and confidence 0.5, exported as JSON records."""
    rules = mine_rules(Tables(spark, data_dir).perception_answers, RULE_QUESTIONS, 0.05, 0.5)
    write_json_records(rules, out_dir or run_dir(spark, "rules_records"))
    return rules


def _answers_per_course(t: Tables) -> DataFrame:
    """How often each combination of rule answers occurs in each course.

    Courses meet the catalog by these counts, so a course with many respondents is no heavier.
    """
    return t.perception_answers.groupBy("co_curso", *RULE_QUESTIONS).agg(F.count("*").alias("n"))


def _area_itemsets_and_rules(spark: SparkSession, data_dir: str, min_support: float,
                             min_confidence: float) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    areas = t.course_catalog.select("co_curso", "co_grupo")
    rows = _answers_per_course(t).join(areas, "co_curso")
    tx = transactions(rows, RULE_QUESTIONS, keep=["co_grupo", "n"])
    itemsets = grouped_frequent_itemsets(tx, ["co_grupo"], min_support, weight="n")
    return itemsets, association_rules(itemsets, min_confidence, group_cols=["co_grupo"])


def rules_by_area(spark: SparkSession, data_dir: str, min_support: float = 0.25,
                  min_confidence: float = 0.7) -> DataFrame:
    """Rules among the three rule questions, mined separately in each subject area."""
    _, rules = _area_itemsets_and_rules(spark, data_dir, min_support, min_confidence)
    return rules.select("co_grupo", "antecedents", "consequents", "support", "confidence", "lift")


def area_rules_support_counts(spark: SparkSession, data_dir: str, min_support: float = 0.25,
                              min_confidence: float = 0.7) -> DataFrame:
    """Per-area rules with the counts behind their shares.

    Beside each rule of ``rules_by_area`` stand the area's number of complete
    transactions and the number holding both sides, so rules found in areas
    with few respondents can be told apart from well-supported ones. The
    counts come from the same mining aggregation; rules and itemsets are
    both small, so attaching them is a join of two small tables.
    """
    itemsets, rules = _area_itemsets_and_rules(spark, data_dir, min_support, min_confidence)
    counts = itemsets.select("co_grupo", "items", "n_rows", "n_transactions")
    union = F.array_sort(F.concat("antecedents", "consequents"))
    return (rules.withColumn("items", union).join(counts, ["co_grupo", "items"])
            .select("co_grupo", "antecedents", "consequents", "n_transactions",
                    F.col("n_rows").alias("n_rule_rows"), "support", "confidence", "lift"))


def mixed_basket_rules(spark: SparkSession, data_dir: str, min_support: float = 0.1,
                       min_confidence: float = 0.5) -> DataFrame:
    """Rules between the three rule answers and in-person study, with every metric.

    In-person study is a 0/1 column: it gives the bare item ``CO_MODALIDADE`` when it is
    not 0, and none otherwise. Respondents of unknown courses are left out.
    """
    t = Tables(spark, data_dir)
    flag = "co_modalidade"
    rows = (_answers_per_course(t).join(t.course_catalog.select("co_curso", flag), "co_curso")
            .dropna(subset=[*RULE_QUESTIONS, flag]))
    items = F.array_compact(F.array(*map(item, RULE_QUESTIONS), F.when(F.col(flag) != 0, flag.upper())))
    tx = rows.select(F.lit("all").alias("basket"), "n", F.array_sort(items).alias("items"))
    itemsets = grouped_frequent_itemsets(tx, ["basket"], min_support, weight="n")
    rules = with_all_metrics(association_rules(itemsets, min_confidence, ["basket"]))
    return order_by_lift(rules.select(
        "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        "confidence", "lift", "representativity", "leverage", "conviction", "zhangs_metric",
        "jaccard", "certainty", "kulczynski"))


def socioeconomic_rules(spark: SparkSession, data_dir: str, min_support: float = 0.2,
                        min_confidence: float = 0.6) -> DataFrame:
    """Rules among socio-economic answers and the admission route per respondent."""
    t = Tables(spark, data_dir)
    exam = latest_version(t.exam_scores.select("resp_id", "loaded_at", *SOCIOECONOMIC_COLUMNS)
                          .where(F.col("resp_id").isNotNull()), "resp_id", "loaded_at")
    adm = latest_version(t.admission_answers.select("resp_id", "loaded_at", "qe_i15")
                         .where(F.col("resp_id").isNotNull()), "resp_id", "loaded_at")
    rows = exam.drop("loaded_at").join(adm.drop("loaded_at"), "resp_id")
    columns = SOCIOECONOMIC_COLUMNS + ["qe_i15"]
    itemsets = frequent_itemsets(transactions(rows, columns), min_support)
    rules = association_rules(itemsets, min_confidence)
    return rules.select("antecedents", "consequents", "support", "confidence", "lift")
