"""Suspicious-activity report (SAR) queue: routing, analyst decisions, backlog and SLA."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.time import MICROS_PER_SECOND, instant_lit, interval_micros, utc_date
from payrisk.operators.upsert import keyed_upsert, require_unique_keys
from payrisk.schema import FLAG_COLUMNS, LABEL_SAR, SAR_PENDING, SAR_QUEUE_COLUMNS

SAR_DEADLINE = "60 minutes"
BACKLOG_THRESHOLD = 100


def route_sar(scored: DataFrame, triggered_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split scored rows into (SAR side, standard side); only the SAR side is stamped.

    A NULL label reaches neither side.
    """
    is_sar = F.col("risk_label") == F.lit(LABEL_SAR)
    sar = scored.filter(is_sar).withColumn(
        "sar_triggered_at", triggered_at if triggered_at is not None else F.current_timestamp()
    )
    standard = scored.filter(~is_sar)
    return sar, standard


def build_sar_queue(scored_hashed: DataFrame, triggered_at: Column | None = None) -> DataFrame:
    """SAR-eligible rows in queue layout, each pending national-agency review."""
    sar, _ = route_sar(scored_hashed, triggered_at)
    return sar.withColumn("sar_status", F.lit(SAR_PENDING)).select(*SAR_QUEUE_COLUMNS)


def normalised_status(c: str = "sar_status") -> Column:
    return F.upper(F.trim(F.col(c)))


def current_decisions(decisions: DataFrame) -> DataFrame:
    """Per transaction id: the latest decision (ties to the larger decision id) and history counts."""
    latest = F.max(F.struct("decided_at", "decision_id", "sar_status", "analyst_ref")).alias("_cur")
    agg = decisions.groupBy("transaction_id").agg(
        latest,
        F.count(F.lit(1)).alias("decision_count"),
        F.min("decided_at").alias("first_decided_at"),
    )
    return agg.select(
        "transaction_id",
        F.upper(F.trim(F.col("_cur.sar_status"))).alias("sar_status"),
        F.col("_cur.decided_at").alias("decided_at"),
        F.col("_cur.decision_id").alias("decision_id"),
        F.col("_cur.analyst_ref").alias("analyst_ref"),
        F.col("decision_count").cast("bigint").alias("decision_count"),
        "first_decided_at",
    )


def refresh_sar_queue(
    silver: DataFrame,
    decisions: DataFrame,
    existing: DataFrame | None = None,
    triggered_at: Column | None = None,
) -> DataFrame:
    """Upsert SAR-eligible silver rows (one per id) into the queue.

    New entries take their status from the latest analyst decision, else pending.
    Entries already queued keep their trigger time, and their status unless a
    decision now exists for them. Duplicate source ids fail the job.
    """
    queue = build_sar_queue(silver, triggered_at)
    status = current_decisions(decisions).select("transaction_id", F.col("sar_status").alias("_decided"))
    fresh = queue.join(status, "transaction_id", "left").select(
        *[
            F.coalesce(F.col("_decided"), F.col("sar_status")).alias("sar_status") if c == "sar_status" else F.col(c)
            for c in SAR_QUEUE_COLUMNS
        ],
        F.col("_decided").isNotNull().alias("_has_decision"),
    )
    if existing is None:
        return require_unique_keys(fresh.drop("_has_decision"), ["transaction_id"], "SAR queue source")
    # Keep the stored trigger time always; keep the stored status unless a decision exists.
    old = existing.select(
        "transaction_id",
        F.col("sar_triggered_at").alias("_old_trig"),
        F.col("sar_status").alias("_old_status"),
    )

    def keep_queued(c: str) -> Column:
        if c == "sar_triggered_at":
            return F.coalesce(F.col("_old_trig"), F.col(c))
        if c == "sar_status":
            return F.when(F.col("_has_decision"), F.col(c)).otherwise(F.coalesce(F.col("_old_status"), F.col(c)))
        return F.col(c)

    merged_src = fresh.join(old, "transaction_id", "left").select(*[keep_queued(c).alias(c) for c in SAR_QUEUE_COLUMNS])
    return keyed_upsert(existing.select(*SAR_QUEUE_COLUMNS), merged_src, ["transaction_id"])


def pending_sars(queue: DataFrame) -> DataFrame:
    """Queue entries still pending review, rounded for display, newest trigger first."""
    return (
        queue.filter(F.col("sar_status") == F.lit(SAR_PENDING))
        .withColumns({"amount_gbp": F.round("amount_gbp", 2), "risk_score": F.round("risk_score", 4)})
        .select(*SAR_QUEUE_COLUMNS)
        .orderBy(F.col("sar_triggered_at").desc())
    )


def sar_backlog(
    entries: DataFrame,
    decisions: DataFrame,
    as_of: str | _dt.datetime,
    threshold: int = BACKLOG_THRESHOLD,
    deadline: str = SAR_DEADLINE,
) -> DataFrame:
    """One row: entries pending at `as_of`, those past the deadline, and the backlog alert."""
    t = instant_lit(as_of)
    cutoff = F.timestamp_micros(F.unix_micros(t) - F.lit(interval_micros(deadline)))
    open_entries = entries.filter(F.col("event_timestamp") <= t).select("transaction_id", "event_timestamp")
    decided = decisions.filter(F.col("decided_at") <= t).select("transaction_id")
    pending = open_entries.join(decided, "transaction_id", "left_anti")
    agg = pending.agg(
        F.count(F.lit(1)).alias("pending_count"),
        F.count_if(F.col("event_timestamp") < cutoff).alias("overdue_count"),
    )
    return agg.select(
        t.alias("as_of"),
        F.col("pending_count").cast("bigint").alias("pending_count"),
        F.col("overdue_count").cast("bigint").alias("overdue_count"),
        (F.col("pending_count") > F.lit(threshold)).alias("backlog_alert"),
    )


def sar_sla_breaches(queue: DataFrame, decisions: DataFrame, deadline: str = SAR_DEADLINE) -> DataFrame:
    """Cases not submitted within the deadline of the payment, with the delay in whole minutes."""
    submitted = (
        decisions.filter(normalised_status() == F.lit("SUBMITTED"))
        .groupBy("transaction_id")
        .agg(F.min("decided_at").alias("submitted_at"))
    )
    cases = queue.select("transaction_id", "event_timestamp").join(submitted, "transaction_id", "left")
    delay_us = F.unix_micros("submitted_at") - F.unix_micros("event_timestamp")
    late = delay_us > F.lit(interval_micros(deadline))
    return cases.filter(F.col("submitted_at").isNull() | late).select(
        "transaction_id",
        "event_timestamp",
        "submitted_at",
        F.floor(delay_us / F.lit(60 * MICROS_PER_SECOND)).cast("bigint").alias("delay_minutes"),
        F.when(F.col("submitted_at").isNull(), F.lit("NOT_SUBMITTED")).otherwise(F.lit("LATE")).alias("breach_kind"),
    )


def daily_sar_report(queue: DataFrame) -> DataFrame:
    """Per UTC date of the payment and type: cases, value and analyst outcomes."""
    status = F.col("sar_status")
    return queue.groupBy(utc_date("event_timestamp").alias("report_date"), "transaction_type").agg(
        F.count(F.lit(1)).alias("sar_cases"),
        F.round(F.sum("amount_gbp"), 2).alias("sar_value_gbp"),
        F.count_if(status == F.lit("SUBMITTED")).alias("submitted_cases"),
        F.count_if(status == F.lit("DISMISSED")).alias("dismissed_cases"),
        F.count_if(status == F.lit(SAR_PENDING)).alias("pending_cases"),
    )


def trace_sar_accounts(queue: DataFrame, accounts_hashed: DataFrame) -> DataFrame:
    """Queue entries joined to the accounts whose hashed IBAN equals the entry's.

    A hot IBAN on the queue side is split by adaptive skew-join handling.
    """
    acc = accounts_hashed.filter(F.col("iban_hash").isNotNull()).select(
        "iban_hash", "account_id", "holder_ref", "account_status"
    )
    return queue.filter(F.col("iban_hash").isNotNull()).join(acc, "iban_hash").select(
        "transaction_id", "account_id", "holder_ref", "account_status", "iban_hash", "amount_gbp", "sar_status"
    )


def sar_reports(cases: DataFrame, accounts: DataFrame, deadline: str = SAR_DEADLINE) -> DataFrame:
    """One report to file for each paying account with pending cases: the cases in order of time, total, grounds, deadline.

    `cases` are scored rows that still hold `account_id`. An account missing from `accounts` gets its report too.
    """
    in_order = F.array_sort(F.collect_list(F.struct("event_timestamp", "transaction_id")))
    raised = F.array(*[F.when(F.max(flag) == 1.0, F.lit(flag)) for flag in FLAG_COLUMNS])
    reports = cases.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("case_count"),
        F.sum("amount_gbp").alias("total_amount_gbp"),
        in_order["transaction_id"].alias("transaction_ids"),
        F.array_sort(F.array_compact(raised)).alias("grounds"),
        F.timestamp_micros(F.unix_micros(F.min("event_timestamp")) + F.lit(interval_micros(deadline))).alias("submit_by"),
    )
    holders = accounts.select("account_id", "holder_ref", "account_status").dropDuplicates(["account_id"])
    return reports.join(holders, "account_id", "left").select(
        "account_id", "holder_ref", "account_status", "case_count", "total_amount_gbp", "transaction_ids", "grounds", "submit_by"
    )
