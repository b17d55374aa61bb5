"""Learning rule weights from analyst outcomes.

Features are the five 0/1 risk flags, so every example falls into one of 32
flag patterns. Spark reduces the examples to at most 64 weighted rows
(pattern x outcome); logistic regression on those weighted rows has exactly the
same objective as on the raw examples. The fit is Spark ML's
`LogisticRegression`, whose objective with `regParam=2*l2` and no elastic net is
mean log-loss + l2 * sum(b_i^2), leaving the intercept unpenalised.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.schema import FLAG_COLUMNS

L2_PENALTY = 0.01
TERMS = ["intercept"] + FLAG_COLUMNS
OUTCOME_LABELS = {"SUBMITTED": 1.0, "DISMISSED": 0.0}
COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("example_count", T.LongType()),
    ]
)


def outcome_examples(silver: DataFrame, current: DataFrame) -> DataFrame:
    """Silver rows whose case was submitted (1) or dismissed (0), with their flags."""
    labelled = current.filter(F.col("sar_status").isin(list(OUTCOME_LABELS))).select(
        "transaction_id",
        F.when(F.col("sar_status") == F.lit("SUBMITTED"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )
    return silver.select("transaction_id", *FLAG_COLUMNS).join(labelled, "transaction_id")


def pattern_counts(examples: DataFrame) -> DataFrame:
    """Examples reduced to one weighted row per (flag pattern, label)."""
    return examples.groupBy(*FLAG_COLUMNS, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_outcome_model(examples: DataFrame, l2: float = L2_PENALTY) -> tuple[list[float] | None, int]:
    """Fit on the examples; returns ([intercept, b1..b5], example_count), or (None, n) without both outcomes."""
    counts = pattern_counts(examples).cache()
    stats = counts.agg(F.sum("weight").alias("n"), F.countDistinct("label").alias("k")).first()
    n = int(stats["n"] or 0)
    if n == 0 or stats["k"] < 2:
        counts.unpersist()
        return None, n
    assembled = VectorAssembler(inputCols=FLAG_COLUMNS, outputCol="features").transform(counts)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=2.0 * l2,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
    )
    model = lr.fit(assembled)
    counts.unpersist()
    return [float(model.intercept)] + [float(x) for x in model.coefficients.toArray()], n


def coefficient_table(spark: SparkSession, coefficients: list[float] | None, example_count: int) -> DataFrame:
    values = coefficients if coefficients is not None else [None] * len(TERMS)
    return spark.createDataFrame(
        [(t, v, example_count) for t, v in zip(TERMS, values)], COEFFICIENT_SCHEMA
    )


def submit_probability(coefficients: list[float]) -> Column:
    """Logistic probability of submission from the flags, with fitted literals."""
    z = F.lit(coefficients[0])
    for c, b in zip(FLAG_COLUMNS, coefficients[1:]):
        z = z + F.col(c) * F.lit(b)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def binary_metrics(scored: DataFrame, score: str, label: str = "label", threshold: float = 0.5) -> dict:
    """Log-loss, AUC and accuracy (predicting 1 at `score >= threshold`) for a scored, labelled set.

    Scores take at most 32 values (one per flag pattern), so the ranking
    statistics come from a grouped table of bounded size.
    """
    eps = 1e-15
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(loss).alias("log_loss"),
        F.avg(((F.col(score) >= F.lit(threshold)).cast("double") == F.col(label)).cast("double")).alias("accuracy"),
    ).first()
    grouped = scored.groupBy(score).agg(F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg"))
    by_score = sorted(grouped.collect(), key=lambda r: r[score])
    total_pos = sum(r["pos"] for r in by_score)
    total_neg = sum(r["neg"] for r in by_score)
    auc = None
    if total_pos and total_neg:
        below, acc = 0.0, 0.0
        for r in by_score:
            acc += r["pos"] * (below + 0.5 * r["neg"])
            below += r["neg"]
        auc = acc / (total_pos * total_neg)
    return {
        "examples": int(agg["n"]),
        "log_loss": None if agg["log_loss"] is None or math.isnan(agg["log_loss"]) else float(agg["log_loss"]),
        "auc": auc,
        "accuracy": None if agg["accuracy"] is None else float(agg["accuracy"]),
    }
