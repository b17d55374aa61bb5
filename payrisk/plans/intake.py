"""Decoding, validation, quarantine and feed-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import rules as rules_fn
from payrisk.functions.decode import decode_envelopes
from payrisk.functions.hashing import hash_pii
from payrisk.functions.time import utc_date
from payrisk.operators import dedup, drift, quality
from payrisk.operators.monitoring import retention_split
from payrisk.plans import common
from payrisk.schema import DECODED_COLUMNS, ENVELOPE_SCHEMA, FEED_COLUMNS, SILVER_COLUMNS
from payrisk.sources.envelopes import DEFAULT_MAX_EVENTS_PER_TRIGGER, encode_envelopes
from payrisk.sources.files import has_line_breaks, read_transaction_csv
from payrisk.sources.tables import new_run_dir


def decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each envelope's body as the 13 transaction fields, with its broker metadata."""
    return common.decoded(spark, base_dir).select(*DECODED_COLUMNS)


def valid_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows whose five mandatory fields are present."""
    return common.valid_feed(spark, base_dir).select(*FEED_COLUMNS)


REJECTED_COLUMNS = [
    "transaction_id", "account_id", "amount_gbp", "transaction_type", "event_timestamp",
    "enqueued_time", "sequence_number", "failure_reason", "captured_at",
]


def rejected_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows missing a mandatory field, tagged with reason and capture time."""
    return quality.rejected_rows(common.feed(spark, base_dir)).select(*REJECTED_COLUMNS)


def classify_failure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected landed rows with their failure category, pending review."""
    rejected = quality.classify_failure(quality.rejected_rows(common.feed(spark, base_dir)))
    return rejected.select(
        "transaction_id", "account_id", "amount_gbp", "transaction_type", "event_timestamp",
        "sequence_number", "failure_reason", "failure_category", "review_status", "captured_at",
    )


def strict_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows that fail an opt-in strict check, with the first failed check."""
    return quality.strict_violations(common.valid_feed(spark, base_dir)).select(
        "transaction_id", "sequence_number", "amount_gbp", "transaction_type", "strict_reason"
    )


def corrupt_message_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected envelopes marked CORRUPT (body not a JSON object) or INCOMPLETE."""
    env = common.envelopes(spark, base_dir).withColumn("_body_state", quality.body_state())
    rows = decode_envelopes(env, keep=["enqueued_time", "sequence_number", "_body_state"])
    rejected = rows.filter(~quality.is_valid())
    return rejected.select(
        "sequence_number",
        "enqueued_time",
        quality.failure_category().alias("failure_category"),
        F.col("_body_state").alias("body_state"),
    )


def feed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows and the count and share of high-value and international rows."""
    return quality.feed_profile(common.feed(spark, base_dir))


def message_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which JSON types each publisher sends for each field, since when, and how many values decoding loses."""
    return drift.message_schema_drift(common.envelopes(spark, base_dir))


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival date and publisher: envelopes by outcome, with distinct ids."""
    return quality.feed_quality_report(common.decoded(spark, base_dir, keep_publisher=True))


def silver_rows(envelopes: DataFrame, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """Envelopes to silver: decode, keep valid rows, hash personal data, score."""
    decoded = decode_envelopes(envelopes)
    valid = quality.valid_rows(decoded)
    return rules_fn.score_transactions(hash_pii(valid, salt)).select(*SILVER_COLUMNS)


def silver_batch(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """Silver computed as one batch over stored envelopes (equals the streaming ingest)."""
    return silver_rows(common.envelopes(spark, base_dir), salt).select(
        "transaction_id", "sequence_number", "account_id_hash", "iban_hash", "counterparty_iban_hash",
        "amount_gbp", "event_timestamp", "risk_score", "risk_label",
    )


def deduplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One landed row per transaction id, the earliest arrival; NULL ids all kept."""
    return dedup.deduplicate(common.feed(spark, base_dir)).select(*FEED_COLUMNS)


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival date: rows, redelivered or repeated extra copies, exact repeats, distinct ids."""
    return dedup.duplicate_delivery_report(common.feed(spark, base_dir))


def bronze_reconcile(
    spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT, output_dir: str | None = None
) -> DataFrame:
    """Valid bronze envelopes whose id is missing from silver, hashed and scored for backfill.

    When an id arrives in several envelopes, the earliest arrival wins. The
    backfill rows are written to their own folder (`output_dir`, by default a new
    run folder; never inside a streaming sink's folder) and returned as written.
    """
    bronze = quality.valid_rows(decode_envelopes(common.envelopes(spark, base_dir)))
    silver_ids = common.feed(spark, base_dir).select("transaction_id").filter(F.col("transaction_id").isNotNull())
    missing = bronze.join(silver_ids, "transaction_id", "left_anti")
    first = dedup.deduplicate(
        missing, order=["enqueued_time", "sequence_number", "stream_offset"], keep_null_keys=False
    )
    rows = rules_fn.score_transactions(hash_pii(first, salt)).select(
        "transaction_id", "account_id_hash", "iban_hash", "counterparty_iban_hash", "amount_gbp",
        "transaction_type", "event_timestamp", "enqueued_time", "sequence_number", "risk_score", "risk_label",
    )
    path = output_dir or f"{new_run_dir(spark, 'backfill')}/silver"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def bronze_retention(
    spark: SparkSession,
    base_dir: str,
    as_of: str = "2024-04-15T00:00:00Z",
    days: int = 90,
    output_dir: str | None = None,
) -> DataFrame:
    """Mark bronze rows kept by the retention window, and rewrite the kept ones.

    Retained rows are written to `<output_dir>/bronze` (by default in a new run
    folder), partitioned by ingest date, and the expired dates are listed in
    `<output_dir>/_expired`; the original
    folder is left for the caller to drop once the new one is in use.
    """
    bronze = common.envelopes(spark, base_dir).withColumn("ingest_date", utc_date("enqueued_time"))
    marked = retention_split(bronze, as_of, days)
    out = output_dir or new_run_dir(spark, "retention")
    kept = marked.filter("retained").drop("retained")
    kept.write.mode("errorifexists").partitionBy("ingest_date").parquet(f"{out}/bronze")
    expired = marked.filter(~F.col("retained")).select("ingest_date").distinct()
    expired.write.mode("errorifexists").parquet(f"{out}/_expired")
    return marked.select("sequence_number", "ingest_date", "retained")


def csv_batch_load(
    spark: SparkSession, csv_path: str, max_rows: int | None = None, line_breaks: bool | None = None
) -> DataFrame:
    """Load a headed transaction CSV under the fixed schema, optionally only its first rows.

    Many tasks share a file whose fields hold no line breaks; by default, the file is searched for them.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, csv_path)
    return read_transaction_csv(spark, csv_path, max_rows, line_breaks)


def event_replay(spark: SparkSession, base_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Turn landed rows into typed JSON envelopes, written where the stream source reads.

    Returns the envelopes as written to `landing_dir` (a new run folder by default).
    """
    landing = landing_dir or f"{new_run_dir(spark, 'replay')}/landing"
    # Files of at most one micro-batch each: a stream reading one file per
    # trigger then takes at most 10,000 envelopes per batch.
    (
        encode_envelopes(common.feed(spark, base_dir))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", DEFAULT_MAX_EVENTS_PER_TRIGGER)
        .parquet(landing)
    )
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(landing)


VALID_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, iban, counterparty_iban, amount_gbp, currency, transaction_type,
       merchant_category, country_code, event_timestamp, device_id, ip_country, is_international,
       enqueued_time, sequence_number
FROM transactions WHERE {common.VALID_FILTER_SQL}
"""

# NaN is tested through its text form: DuckDB 2.0 drops NaN rows when `isnan` meets pushed-down filters.
STRICT_VALIDATION_SQL = f"""
SELECT transaction_id, sequence_number, amount_gbp, transaction_type, strict_reason FROM (
  SELECT *, CASE
    WHEN amount_gbp::VARCHAR = 'nan' THEN 'AMOUNT_NAN'
    WHEN amount_gbp < 0 THEN 'AMOUNT_NEGATIVE'
    WHEN trim(transaction_id) = '' OR trim(account_id) = '' THEN 'EMPTY_IDENTIFIER'
    WHEN upper(trim(transaction_type)) NOT IN ('CARD','BACS','CHAPS','FPS') THEN 'UNKNOWN_TXN_TYPE'
  END AS strict_reason
  FROM transactions WHERE {common.VALID_FILTER_SQL}
) WHERE strict_reason IS NOT NULL
"""

FEED_PROFILE_SQL = """
SELECT total_rows, high_value_rows, round(100.0 * high_value_rows / total_rows, 1) AS high_value_pct,
       international_rows, round(100.0 * international_rows / total_rows, 1) AS international_pct
FROM (
  SELECT count(*)::BIGINT AS total_rows,
         count(*) FILTER (WHERE amount_gbp >= 5000)::BIGINT AS high_value_rows,
         count(*) FILTER (WHERE is_international)::BIGINT AS international_rows
  FROM transactions
)
"""

DEDUPLICATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY enqueued_time, sequence_number) AS rn
  FROM transactions WHERE transaction_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM transactions WHERE transaction_id IS NULL
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY enqueued_time, sequence_number) AS rn,
    count(*) OVER (PARTITION BY transaction_id, account_id, iban, counterparty_iban, amount_gbp, currency,
      transaction_type, merchant_category, country_code, event_timestamp, device_id, ip_country, is_international,
      enqueued_time, sequence_number) AS copies
  FROM transactions WHERE transaction_id IS NOT NULL
)
SELECT DATE '1970-01-01' + CAST(floor(epoch(enqueued_time) / 86400) AS INTEGER) AS arrival_date,
       count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE rn > 1)::BIGINT AS extra_copies,
       count(*) FILTER (WHERE rn > 1 AND copies > 1)::BIGINT AS exact_repeats,
       count(DISTINCT transaction_id)::BIGINT AS distinct_ids
FROM ranked GROUP BY 1
"""

BRONZE_RETENTION_SQL = """
SELECT sequence_number, ingest_date, ingest_date >= DATE '2024-04-15' - INTERVAL 90 DAY AS retained FROM (
  SELECT sequence_number,
         DATE '1970-01-01' + CAST(floor(epoch(enqueued_time) / 86400) AS INTEGER) AS ingest_date
  FROM payment_messages
)
"""
