"""Sampling rates that mix documents to target domain weights, with soft domain membership."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import id_and_text, save

#: Labelled documents that the domain classifier is fitted on at most (those with the smallest hashes).
LABELLED_ROWS = 10_000
#: Slots that the words are hashed to. The time to fit the classifier grows with them.
WORD_SLOTS = 1 << 14
#: Domains told by the labels, with their target shares of the tokens.
TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
#: The good tokens asked for, relative to those there are.
HEADROOM = 1.25
#: Gradient steps at most; fewer are taken once the totals match or stop getting nearer.
STEPS = 20

_SHAPE = """
SELECT *, (length(text) - length(regexp_replace(text, '[A-Z]+', ''))) / (length(text) + 1) AS capitals,
       (length(text) - length(regexp_replace(text, '[^\\\\p{L}\\\\s]+', ''))) / (length(text) + 1) AS signs,
       split(lower(text), '[^\\\\p{L}]+') AS words
FROM __THIS__"""


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """(id, n_tokens, p): white-space tokens of each text of (id, text), and its chance of each domain.

    ``labelled`` has (id, domain). A logistic regression on hashed words and on the shares
    of capitals and signs learns from at most ``LABELLED_ROWS`` of them. Rare words aren't
    scaled up, as they would then be learnt by heart.
    """
    known = (labelled.where(F.col("domain").isin(domains)).orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)
             .withColumn("label", F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1))
    rows = docs.join(F.broadcast(known), "id")
    n_tokens = F.regexp_count("text", F.lit("[^ \\t-\\r]+")).cast("long")
    found = {int(r.label) for r in rows.select("label").distinct().collect()}
    if len(found) < 2:  # nothing to tell apart
        p = F.array(*[F.lit(float(k in found)) if found else F.lit(1.0 / len(domains)) for k in range(len(domains))])
        return docs.select("id", n_tokens.alias("n_tokens"), p.alias("p"))
    model = Pipeline(stages=[
        SQLTransformer(statement=_SHAPE), HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_SLOTS, binary=True),
        VectorAssembler(inputCols=["counts", "capitals", "signs"], outputCol="features"),
        LogisticRegression(maxIter=30, regParam=0.001, standardization=False, family="multinomial")]).fit(rows)
    p = vector_to_array("probability")
    padded = F.array(*[F.coalesce(F.get(p, F.lit(k)), F.lit(0.0)) for k in range(len(domains))])
    return model.transform(docs).select("id", n_tokens.alias("n_tokens"), padded.alias("p"))


def _solve(a: list[list[float]], b: list[float]) -> list[float]:
    """Solution of a small symmetric system by elimination."""
    n = len(b)
    rows = [r[:] + [y] for r, y in zip(a, b)]
    for i in range(n):
        for j in range(i + 1, n):
            f = rows[j][i] / rows[i][i]
            rows[j] = [x - f * y for x, y in zip(rows[j], rows[i])]
    out = [0.0] * n
    for i in reversed(range(n)):
        out[i] = (rows[i][n] - sum(rows[i][j] * out[j] for j in range(i + 1, n))) / rows[i][i]
    return out


def _rate(steps: list[list[float]], most: float) -> Column:
    """A document's rate after projected steps from 1: each lowers it by p . step, within 0 and ``most``."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    return F.aggregate(moves, F.lit(1.0), lambda rate, s: F.least(F.lit(float(most)), F.greatest(
        F.lit(0.0), rate - F.aggregate(F.zip_with("p", s, lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x))))


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-4,
              most: float = float("inf")) -> DataFrame:
    """Add a ``rate`` of 0 to ``most`` to (id, n_tokens, p), so that domain totals match the targets.

    The expected tokens of domain k are sum(rate * n_tokens * p[k]). Their squared distance
    from ``targets`` is lowered by projected gradient steps, scaled by the second moments of
    p as long as that leads nearer, and plain ones of growing length after that. A step is one aggregation over all documents; only as many sums as there are domains
    (squared) reach the driver. Targets that cannot be met are met as nearly as the steps get;
    no step that leads away is kept.
    """
    k, total = range(len(targets)), sum(targets) or 1.0
    at = lambda i: F.col("p")[i]

    def totals(steps: list[list[float]]) -> tuple[list[float], list[list[float]], float]:
        """Distance from each target, and the second moments of p over documents in use and (summed) over all."""
        rated = members.withColumn("rate", _rate(steps, most))
        share = F.col("n_tokens") / total
        on = share * (F.col("rate") > 0).cast("double")
        sums = rated.agg(*[F.sum(F.col("rate") * share * at(i)).alias(f"s{i}") for i in k],
                         *[F.sum(on * at(i) * at(j)).alias(f"m{i}_{j}") for i in k for j in k],
                         F.sum(share * sum(at(i) * at(i) for i in k)).alias("size")).first()
        return ([(sums[f"s{i}"] or 0.0) - targets[i] / total for i in k],
                [[(sums[f"m{i}_{j}"] or 0.0) + 1e-6 * (i == j) for j in k] for i in k], sums["size"] or 1.0)

    steps: list[list[float]] = []
    gap, moments, size = totals(steps)
    far, scale, length = math.hypot(*gap), 1.0, 1.0
    for _ in range(STEPS):
        if far < tolerance:
            break
        scaled = scale > 0.05
        step = [scale * x for x in _solve(moments, gap)] if scaled else [length * g / size for g in gap]
        new_gap, new_moments, _ = totals(steps + [step])
        new = math.hypot(*new_gap)
        if new < 0.99 * far:
            steps.append(step)
            gap, moments, far = new_gap, new_moments, new
            length *= 1 if scaled else 2
        elif scaled:
            scale /= 4
        elif length > 1:
            length = max(1.0, length / 4)
        else:  # a plain gradient step of this length never leads away, so the end is reached
            break
    return members.withColumn("rate", _rate(steps, most))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, headroom: float = HEADROOM,
                  most: float = float("inf"), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, p, rate): how often to use each document for the target domain weights.

    ``labelled`` has (id, domain); the first domain of ``targets`` sets the budget, which is
    ``headroom`` times its expected tokens. No rate exceeds ``most``. Null texts are empty and have a rate too. Rows
    without an id are left out; repeated rows are rated alike. With no tokens, rates are 1.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    members = save(domain_posteriors(texts, labelled, list(targets)), "domains")
    expected = members.agg(*[F.sum(F.col("n_tokens") * F.col("p")[k]) for k in range(len(targets))]).first()
    known = {r.domain for r in labelled.where(F.col("domain").isin(list(targets))).select("domain").distinct().collect()}
    weights = list(targets.values())
    # a domain without labelled documents can't be told, so its share is left as it is
    totals = [headroom * ((expected[0] or 0.0) * w / weights[0] if d in known or not known else expected[k] or 0.0)
              for k, (d, w) in enumerate(targets.items())]
    return fit_rates(members, totals, most=most)


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain of each labelled document: toxic, poor or good text."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), domain.alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling rate of every document, with its tokens and domain posteriors."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_documents(docs, labelled_domains(spark, data_dir)).withColumnRenamed("id", "doc_id")
