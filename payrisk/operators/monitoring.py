"""Operational monitors: fraud and dead-letter spikes, lateness, lag and the alert table.

Every monitor is an event-time window aggregate, so the same function serves a
batch table and a stream (add a watermark on streams to bound state).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.time import instant_lit, seconds_between, utc_date, utc_hour

FRAUD_SPIKE_WINDOW = "5 minutes"
FRAUD_SPIKE_THRESHOLD = 50
DEAD_LETTER_WINDOW = "1 minute"
DEAD_LETTER_THRESHOLD = 10
WATERMARK_SECONDS = 600
LAG_TARGET_SECONDS = 30
LAG_ALERT_SECONDS = 120
LATENESS_CANDIDATES = (2, 5, 10, 15, 30, 60)


def _window(ts: str, window: str, slide: str | None) -> Column:
    return F.window(ts, window, slide) if slide else F.window(ts, window)


def fraud_spike(
    high_value: DataFrame,
    window: str = FRAUD_SPIKE_WINDOW,
    slide: str | None = None,
    threshold: int = FRAUD_SPIKE_THRESHOLD,
) -> DataFrame:
    """Event-time windows (tumbling, or sliding when `slide` is set) with more than `threshold` rows."""
    agg = high_value.groupBy(_window("event_timestamp", window, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("high_value_count"), F.sum("amount_gbp").alias("total_amount_gbp")
    )
    return agg.filter(F.col("high_value_count") > F.lit(threshold)).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "high_value_count",
        "total_amount_gbp",
    )


def dead_letter_spike(
    rejects: DataFrame, window: str = DEAD_LETTER_WINDOW, threshold: int = DEAD_LETTER_THRESHOLD
) -> DataFrame:
    """Arrival-time windows with more than `threshold` rejected envelopes."""
    agg = rejects.groupBy(F.window("enqueued_time", window).alias("w")).agg(F.count(F.lit(1)).alias("reject_count"))
    return agg.filter(F.col("reject_count") > F.lit(threshold)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reject_count"
    )


def arrival_delay_monitor(feed: DataFrame, watermark_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Per arrival hour: rows, worst delay, rows past the watermark and rows arriving before their event time."""
    rows = feed.filter(F.col("event_timestamp").isNotNull()).select(
        utc_hour("enqueued_time").alias("arrival_hour"),
        seconds_between("enqueued_time", "event_timestamp").alias("_delay"),
    )
    return rows.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("_delay").alias("max_delay_seconds"),
        F.count_if(F.col("_delay") > F.lit(float(watermark_seconds))).alias("late_over_watermark"),
        F.count_if(F.col("_delay") < F.lit(0.0)).alias("negative_delay"),
    )


def lateness_profile(
    feed: DataFrame, candidates: Sequence[int] = LATENESS_CANDIDATES, accuracy: int = 100000
) -> DataFrame:
    """Share of rows each candidate watermark (minutes) covers, with delay quantiles.

    One global aggregate (exact counts plus one quantile sketch), then one output
    row per candidate by exploding a literal array; no join is needed.
    """
    delay = seconds_between("enqueued_time", "event_timestamp")
    rows = feed.filter(F.col("event_timestamp").isNotNull()).select(delay.alias("_delay"))
    covered = [F.count_if(F.col("_delay") <= F.lit(float(m * 60))).alias(f"_c{i}") for i, m in enumerate(candidates)]
    agg = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_delay", [0.5, 0.9, 0.99, 0.999], accuracy).alias("_q"),
        *covered,
    )
    per_candidate = F.array(
        *[
            F.struct(F.lit(int(m)).alias("watermark_minutes"), F.col(f"_c{i}").alias("_covered"))
            for i, m in enumerate(candidates)
        ]
    )
    return agg.select(F.inline(per_candidate), "_n", "_q").select(
        "watermark_minutes",
        F.try_divide(F.col("_covered") * F.lit(100.0), F.col("_n").cast("double")).alias("covered_pct"),
        F.col("_q")[0].alias("p50_delay_seconds"),
        F.col("_q")[1].alias("p90_delay_seconds"),
        F.col("_q")[2].alias("p99_delay_seconds"),
        F.col("_q")[3].alias("p999_delay_seconds"),
    )


def ingest_lag(
    processed: DataFrame,
    window: str = "1 minute",
    target_seconds: int = LAG_TARGET_SECONDS,
    alert_seconds: int = LAG_ALERT_SECONDS,
) -> DataFrame:
    """Per arrival window: delay from broker arrival to processing, against target and alert."""
    lag = seconds_between("processed_at", "enqueued_time")
    rows = processed.select("enqueued_time", lag.alias("_lag"))
    agg = rows.groupBy(F.window("enqueued_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("_lag").alias("avg_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count_if(F.col("_lag") <= F.lit(float(target_seconds))).alias("within_target"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "row_count",
        "avg_lag_seconds",
        "max_lag_seconds",
        "within_target",
        (F.col("max_lag_seconds") > F.lit(float(alert_seconds))).alias("lag_alert"),
    )


def monitoring_alerts(
    fraud_windows: DataFrame,
    dead_letter_windows: DataFrame,
    backlog: DataFrame,
    fraud_threshold: int = FRAUD_SPIKE_THRESHOLD,
    dead_letter_threshold: int = DEAD_LETTER_THRESHOLD,
    backlog_threshold: int = 100,
) -> DataFrame:
    """One alert table: fraud spikes, dead-letter spikes and the SAR backlog alert."""

    def shape(df: DataFrame, kind: str, start: str, end: str, value: str, threshold: int) -> DataFrame:
        return df.select(
            F.lit(kind).alias("alert_type"),
            F.col(start).alias("window_start"),
            F.col(end).alias("window_end"),
            F.col(value).cast("bigint").alias("value"),
            F.lit(threshold).cast("bigint").alias("threshold"),
        )

    return (
        shape(fraud_windows, "FRAUD_SPIKE", "window_start", "window_end", "high_value_count", fraud_threshold)
        .unionByName(
            shape(dead_letter_windows, "DEAD_LETTER_SPIKE", "window_start", "window_end", "reject_count",
                  dead_letter_threshold)
        )
        .unionByName(
            shape(backlog.filter("backlog_alert"), "SAR_BACKLOG", "as_of", "as_of", "pending_count", backlog_threshold)
        )
    )


def retention_split(bronze: DataFrame, as_of: str | _dt.datetime, days: int = 90) -> DataFrame:
    """Mark each bronze row retained when its ingest date is within `days` of `as_of`'s UTC date."""
    cutoff = F.date_sub(utc_date(instant_lit(as_of)), days)
    return bronze.withColumn("retained", F.col("ingest_date") >= cutoff)
