"""Validation, quarantine and data-quality reporting.

A row is valid when its five mandatory fields are non-NULL; nothing else is
checked by default, so valid and rejected rows partition the input exactly.
Stricter checks are opt-in (`strict_violations`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.decode import body_is_object, decode_envelopes
from payrisk.functions.time import utc_date
from payrisk.schema import FAILURE_REASON, MANDATORY_FIELDS, REVIEW_PENDING

# Failure category per missing field, in the order they are tested.
FAILURE_ORDER = [
    ("transaction_id", "MISSING_TRANSACTION_ID"),
    ("amount_gbp", "MISSING_AMOUNT"),
    ("event_timestamp", "MISSING_TIMESTAMP"),
    ("account_id", "MISSING_ACCOUNT_ID"),
    ("transaction_type", "MISSING_TXN_TYPE"),
]
SCHEMA_MISMATCH = "SCHEMA_MISMATCH"

# Payment types the opt-in strict check accepts.
KNOWN_TRANSACTION_TYPES = ["CARD", "BACS", "CHAPS", "FPS"]


def is_valid() -> Column:
    """True when every mandatory field is present (never NULL itself)."""
    cond = None
    for c in MANDATORY_FIELDS:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_valid())


def split_envelopes(envelopes: DataFrame, captured_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode envelopes once and split them into (valid rows, rejected rows with reason and capture time)."""
    decoded = decode_envelopes(envelopes)
    return valid_rows(decoded), rejected_rows(decoded, captured_at)


def high_value_rows(df: DataFrame, threshold_gbp: float = 5000.0) -> DataFrame:
    """Rows at or above the high-value threshold (inclusive; NaN counts as above, NULL never passes)."""
    return df.filter(F.col("amount_gbp") >= F.lit(float(threshold_gbp)))


def rejected_rows(df: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """The exact complement of `valid_rows`, tagged with a reason and capture time."""
    return df.filter(~is_valid()).withColumns(
        {
            "failure_reason": F.lit(FAILURE_REASON),
            "captured_at": captured_at if captured_at is not None else F.current_timestamp(),
        }
    )


def failure_category() -> Column:
    """Category from the first NULL mandatory field in the fixed order."""
    expr = None
    for c, category in FAILURE_ORDER:
        expr = F.when(F.col(c).isNull(), F.lit(category)) if expr is None else expr.when(
            F.col(c).isNull(), F.lit(category)
        )
    return expr.otherwise(F.lit(SCHEMA_MISMATCH))


def classify_failure(df: DataFrame, captured_at: Column | None = None) -> DataFrame:
    """Add `failure_category` and `review_status`, and stamp `captured_at`."""
    return df.withColumns(
        {
            "failure_category": failure_category(),
            "review_status": F.lit(REVIEW_PENDING),
            "captured_at": captured_at if captured_at is not None else F.current_timestamp(),
        }
    )


def strict_violations(valid: DataFrame) -> DataFrame:
    """Rows of a valid feed that break an opt-in check, with the first broken one."""
    amount = F.col("amount_gbp")
    reason = (
        F.when(F.isnan(amount), F.lit("AMOUNT_NAN"))
        .when(amount < F.lit(0.0), F.lit("AMOUNT_NEGATIVE"))
        .when(
            (F.trim(F.col("transaction_id")) == F.lit("")) | (F.trim(F.col("account_id")) == F.lit("")),
            F.lit("EMPTY_IDENTIFIER"),
        )
        .when(~F.upper(F.trim(F.col("transaction_type"))).isin(KNOWN_TRANSACTION_TYPES), F.lit("UNKNOWN_TXN_TYPE"))
    )
    return valid.withColumn("strict_reason", reason).filter(F.col("strict_reason").isNotNull())


def body_state(col: str = "body") -> Column:
    """'CORRUPT' when the body is not a JSON object (empty, broken, array, scalar), else 'INCOMPLETE'."""
    return F.when(body_is_object(col), F.lit("INCOMPLETE")).otherwise(F.lit("CORRUPT"))


def outcome() -> Column:
    """'VALID' for a valid row, else its failure category."""
    return F.when(is_valid(), F.lit("VALID")).otherwise(failure_category())


def feed_quality_report(decoded: DataFrame) -> DataFrame:
    """Per arrival date, publisher and outcome: envelopes and distinct transaction ids.

    `decoded` must carry `publisher` and `enqueued_time`. The distinct count is a
    two-level aggregate that Spark pre-aggregates on the map side.
    """
    return (
        decoded.select(
            utc_date("enqueued_time").alias("arrival_date"),
            "publisher",
            outcome().alias("outcome"),
            "transaction_id",
        )
        .groupBy("arrival_date", "publisher", "outcome")
        .agg(
            F.count(F.lit(1)).alias("envelope_count"),
            F.countDistinct("transaction_id").alias("distinct_transactions"),
        )
    )


def feed_profile(df: DataFrame, high_value_threshold: float = 5000.0) -> DataFrame:
    """One row: total rows, and count and share of high-value and international rows."""
    total = F.count(F.lit(1))
    high = F.count_if(F.col("amount_gbp") >= F.lit(high_value_threshold))
    intl = F.count_if(F.col("is_international") == F.lit(True))
    agg = df.agg(total.alias("total_rows"), high.alias("high_value_rows"), intl.alias("international_rows"))

    def pct(c: str) -> Column:
        return F.round(F.try_divide(F.col(c) * F.lit(100.0), F.col("total_rows").cast("double")), 1)

    return agg.select(
        "total_rows",
        "high_value_rows",
        pct("high_value_rows").alias("high_value_pct"),
        "international_rows",
        pct("international_rows").alias("international_pct"),
    )


def pending_review(dead_letters: DataFrame) -> DataFrame:
    """Dead-letter entries awaiting review, newest capture first."""
    return (
        dead_letters.filter(F.col("review_status") == F.lit("PENDING"))
        .select("transaction_id", "failure_category", "review_status", "captured_at")
        .orderBy(F.col("captured_at").desc())
    )
