"""Hourly KPIs, the dashboard view, executive summaries and roll-ups.

KPI groups are small (hours x types x labels), so every aggregate here is a
hash aggregate with map-side partial aggregation: the shuffle carries one
partial row per group per task, whatever the feed size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.time import MICROS_PER_HOUR, instant_lit, utc_date, utc_hour
from payrisk.schema import KPI_COLUMNS, LABEL_SAR

# Risk scores carry 4 decimal places; summing them as integers of 1/10000 keeps
# the group mean exact until one final division.
SCORE_UNITS = 10000

# Money is summed exactly in decimal, taking each amount at its shortest decimal
# spelling, so a mean that falls exactly on a half cent rounds up, as it should.
# Amounts from EXACT_BELOW on, infinite ones and NaN have no such decimal.
MONEY_DECIMAL = "decimal(38,12)"
EXACT_BELOW = 1e15

# Dashboard status bands on the exact group mean score.
RAG_RED = 0.6
RAG_AMBER = 0.4


def score_units(c: str = "risk_score") -> Column:
    return F.round(F.col(c) * F.lit(float(SCORE_UNITS))).cast("bigint")


def has_exact_money(c: Column | str = "amount_gbp") -> Column:
    """True for amounts that `exact_money` can hold (Spark orders NaN above every number)."""
    return F.abs(c) < F.lit(EXACT_BELOW)


def exact_money(c: Column | str = "amount_gbp") -> Column:
    """The amount as an exact decimal; NULL for huge amounts and NaN (callers track those separately)."""
    amount = F.col(c) if isinstance(c, str) else c
    return F.when(has_exact_money(amount), amount.cast(MONEY_DECIMAL))


def kpi_aggregates() -> list[Column]:
    """Mergeable partial aggregates behind one KPI row."""
    return [
        F.count("transaction_id").alias("transaction_count"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(exact_money()).alias("_amount_exact"),
        F.sum("amount_gbp").alias("_amount_plain"),
        F.count_if(~has_exact_money()).alias("_amounts_inexact"),
        F.max("amount_gbp").alias("max_amount_gbp"),
        F.sum(score_units()).alias("_score_units"),
        F.count_if(F.col("risk_label") == F.lit(LABEL_SAR)).alias("sar_count"),
        F.count("amount_gbp").alias("_amounts"),
    ]


def finish_kpis(agg: DataFrame, calculated_at: Column | None = None) -> DataFrame:
    """Turn the partial aggregates into KPI columns.

    The mean score is one correctly rounded division of exact integers, so
    comparing it with a band edge gives the same answer as exact arithmetic.
    Money totals and means come from the exact decimal sum, or from the plain sum
    of doubles in a group with a huge, infinite or NaN amount.
    """
    inexact = F.col("_amounts_inexact") > 0
    total = F.when(inexact, F.col("_amount_plain")).otherwise(F.col("_amount_exact").cast("double"))
    mean = F.when(inexact, F.col("_amount_plain") / F.col("_amounts")).otherwise(
        (F.col("_amount_exact") / F.col("_amounts")).cast("double")
    )
    return agg.select(
        "hour_bucket",
        "transaction_type",
        "risk_label",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        total.alias("total_amount_gbp"),
        mean.alias("avg_amount_gbp"),
        F.col("max_amount_gbp"),
        (F.col("_score_units").cast("double") / (F.col("_rows").cast("double") * F.lit(float(SCORE_UNITS)))).alias(
            "avg_risk_score"
        ),
        F.col("sar_count").cast("bigint").alias("sar_count"),
        (calculated_at if calculated_at is not None else F.current_timestamp()).alias("calculated_at"),
    )


def hourly_kpis(
    scored: DataFrame, calculated_at: Column | None = None, arrived_since: Column | None = None
) -> DataFrame:
    """Per UTC hour, payment type (as stored) and label: counts, money and score KPIs.

    With `arrived_since`, only hours in which some row arrived at or after that instant.
    """
    groups = scored.groupBy(utc_hour("event_timestamp").alias("hour_bucket"), "transaction_type", "risk_label")
    if arrived_since is None:
        return finish_kpis(groups.agg(*kpi_aggregates()), calculated_at)
    agg = groups.agg(*kpi_aggregates(), F.max("enqueued_time").alias("_latest"))
    hour = Window.partitionBy("hour_bucket")
    changed = agg.withColumn("_latest", F.max("_latest").over(hour)).filter(F.col("_latest") >= arrived_since)
    return finish_kpis(changed, calculated_at)


def rag_status(avg_score: Column) -> Column:
    return (
        F.when(avg_score >= F.lit(RAG_RED), F.lit("Red"))
        .when(avg_score >= F.lit(RAG_AMBER), F.lit("Amber"))
        .otherwise(F.lit("Green"))
    )


def kpi_dashboard(kpis: DataFrame) -> DataFrame:
    """KPIs with money rounded to 2 places, score to 4, a RAG status; newest hour first."""
    return kpis.select(
        *[c for c in KPI_COLUMNS[:4]],
        F.round("total_amount_gbp", 2).alias("total_amount_gbp"),
        F.round("avg_amount_gbp", 2).alias("avg_amount_gbp"),
        F.round("max_amount_gbp", 2).alias("max_amount_gbp"),
        F.round("avg_risk_score", 4).alias("avg_risk_score"),
        "sar_count",
        "calculated_at",
        rag_status(F.col("avg_risk_score")).alias("rag_status"),
    ).orderBy(F.col("hour_bucket").desc())


DEFAULT_AS_OF = "2024-01-30T12:30:00Z"


def _summary(rows: DataFrame, avg_score: Column) -> DataFrame:
    total_tx = F.sum("transaction_count")
    total_sar = F.sum("sar_count")
    return (
        rows.groupBy(utc_date("hour_bucket").alias("report_date"))
        .agg(
            total_tx.cast("bigint").alias("total_transactions"),
            F.round(F.sum("total_amount_gbp"), 2).alias("total_value_gbp"),
            total_sar.cast("bigint").alias("total_sar_events"),
            F.round(
                F.try_divide(total_sar.cast("double") * F.lit(100.0), F.nullif(total_tx, F.lit(0)).cast("double")),
                4,
            ).alias("sar_rate_pct"),
            avg_score.alias("avg_risk_score"),
            F.max("max_amount_gbp").alias("max_single_txn_gbp"),
        )
        .orderBy(F.col("report_date").desc())
    )


def executive_summary(dashboard: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily summary of dashboard buckets from 24 hours before `as_of` onwards.

    Sums the dashboard's rounded values and averages its rounded group scores
    without weighting, as the executive view always has.
    """
    cutoff = F.timestamp_micros(F.unix_micros(instant_lit(as_of)) - F.lit(24 * MICROS_PER_HOUR))
    rows = dashboard.filter(F.col("hour_bucket") >= cutoff)
    # The rounded scores have 4 places; their mean is taken in decimal so a half-way mean rounds up.
    mean = F.round(F.avg(F.col("avg_risk_score").cast("decimal(12,4)")), 4).cast("double")
    return _summary(rows, mean)


def executive_summary_weighted(kpis: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """As `executive_summary` over [as_of - 24h, as_of), with the score weighted by count.

    Money columns use the dashboard rounding; the weighted score uses unrounded KPIs.
    """
    end = instant_lit(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(24 * MICROS_PER_HOUR))
    rows = kpis.filter((F.col("hour_bucket") >= start) & (F.col("hour_bucket") < end)).select(
        "hour_bucket",
        "transaction_count",
        F.round("total_amount_gbp", 2).alias("total_amount_gbp"),
        "sar_count",
        F.round("max_amount_gbp", 2).alias("max_amount_gbp"),
        # mean x count recovers each bucket's exact sum of scores in 1/10000 units
        F.round(F.col("avg_risk_score") * F.col("transaction_count") * F.lit(float(SCORE_UNITS)))
        .cast("bigint")
        .alias("_score_units"),
    )
    weighted = F.round(
        F.try_divide(F.sum("_score_units").cast("decimal(38,0)"), F.sum("transaction_count").cast("decimal(38,0)"))
        / F.lit(SCORE_UNITS),
        4,
    ).cast("double")
    return _summary(rows, weighted)


def daily_kpi_rollup(scored: DataFrame) -> DataFrame:
    """Totals at four levels: (date, type, label), (date, type), (date) and overall."""
    agg = scored.rollup(
        utc_date("event_timestamp").alias("report_date"), "transaction_type", "risk_label"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount_gbp").alias("total_amount_gbp"),
        F.count_if(F.col("risk_label") == F.lit(LABEL_SAR)).alias("sar_payments"),
    )
    # grouping_id has one bit per rolled-up column: 0 -> level 3, 1 -> 2, 3 -> 1, 7 -> 0.
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return agg.select(
        level.cast("int").alias("level"),
        "report_date",
        "transaction_type",
        "risk_label",
        F.col("payment_count").cast("bigint").alias("payment_count"),
        "total_amount_gbp",
        F.col("sar_payments").cast("bigint").alias("sar_payments"),
    )


def approx_hourly_reach(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour and type: exact payments, approximate distinct accounts and devices.

    HyperLogLog++ sketches merge map-side, so no account list is ever gathered.
    """
    return valid.groupBy(utc_hour("event_timestamp").alias("hour_bucket"), "transaction_type").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.approx_count_distinct("account_id", rsd).alias("approx_accounts"),
        F.approx_count_distinct("device_id", rsd).alias("approx_devices"),
    )


def amount_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC date and type: payment count and approximate p50/p90/p99 amounts (NaN excluded)."""
    rows = valid.filter(~F.isnan("amount_gbp"))
    q = F.percentile_approx("amount_gbp", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(utc_date("event_timestamp").alias("report_date"), "transaction_type").agg(
        F.count(F.lit(1)).alias("payment_count"), q.alias("_q")
    )
    return agg.select(
        "report_date",
        "transaction_type",
        "payment_count",
        F.col("_q")[0].alias("p50_amount_gbp"),
        F.col("_q")[1].alias("p90_amount_gbp"),
        F.col("_q")[2].alias("p99_amount_gbp"),
    )
