"""Fixed schemas and column lists shared by every job.

The transaction schema is fixed on purpose: bodies are parsed against it and
never inferred, so a producer cannot change the silver layout by sending new keys.
"""

from pyspark.sql import types as T

# The 13 fields of one payment record, in wire order.
TRANSACTION_FIELDS = [
    ("transaction_id", T.StringType()),
    ("account_id", T.StringType()),
    ("iban", T.StringType()),
    ("counterparty_iban", T.StringType()),
    ("amount_gbp", T.DoubleType()),
    ("currency", T.StringType()),
    ("transaction_type", T.StringType()),
    ("merchant_category", T.StringType()),
    ("country_code", T.StringType()),
    ("event_timestamp", T.TimestampType()),
    ("device_id", T.StringType()),
    ("ip_country", T.StringType()),
    ("is_international", T.BooleanType()),
]
TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])
TRANSACTION_COLUMNS = [n for n, _ in TRANSACTION_FIELDS]

# The landed feed: the record plus the broker arrival time and sequence number.
FEED_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("enqueued_time", T.TimestampType(), True),
        T.StructField("sequence_number", T.LongType(), True),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Raw broker envelope: metadata plus an opaque UTF-8 JSON body.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.LongType(), True),
        T.StructField("enqueued_time", T.TimestampType(), True),
        T.StructField("stream_offset", T.StringType(), True),
        T.StructField("partition_key", T.StringType(), True),
        T.StructField("publisher", T.StringType(), True),
        T.StructField("body", T.BinaryType(), True),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
ENVELOPE_META = ["enqueued_time", "stream_offset", "sequence_number"]

# Decoded envelope: the 13 fields, then the broker metadata that is kept.
DECODED_COLUMNS = TRANSACTION_COLUMNS + ENVELOPE_META

# Mandatory fields, in the order that decides a reject's failure category.
MANDATORY_FIELDS = ["transaction_id", "account_id", "amount_gbp", "transaction_type", "event_timestamp"]

# Personal fields replaced by salted hashes before anything leaves bronze.
PII_FIELDS = ["account_id", "iban", "counterparty_iban"]

FLAG_COLUMNS = [
    "risk_high_value",
    "risk_international",
    "risk_merchant_category",
    "risk_geo_mismatch",
    "risk_round_amount",
]
SCORE_COLUMNS = FLAG_COLUMNS + ["risk_score", "risk_label"]

KPI_KEYS = ["hour_bucket", "transaction_type", "risk_label"]
KPI_COLUMNS = KPI_KEYS + [
    "transaction_count",
    "total_amount_gbp",
    "avg_amount_gbp",
    "max_amount_gbp",
    "avg_risk_score",
    "sar_count",
    "calculated_at",
]

SAR_QUEUE_COLUMNS = [
    "transaction_id",
    "iban_hash",
    "counterparty_iban_hash",
    "amount_gbp",
    "transaction_type",
    "merchant_category",
    "country_code",
    "event_timestamp",
    "risk_score",
    "risk_label",
    "sar_triggered_at",
    "sar_status",
]

# Silver: decoded record without raw personal data, hashes, then the score.
SILVER_COLUMNS = (
    [c for c in TRANSACTION_COLUMNS if c not in PII_FIELDS]
    + ENVELOPE_META
    + [f"{c}_hash" for c in PII_FIELDS]
    + SCORE_COLUMNS
)

DEAD_LETTER_COLUMNS = DECODED_COLUMNS + ["failure_reason", "failure_category", "review_status", "captured_at"]

# Labels and statuses written to the output tables.
LABEL_SAR = "SAR_ELIGIBLE"
LABEL_EDD = "ENHANCED_DUE_DILIGENCE"
LABEL_ELEVATED = "ELEVATED"
LABEL_LOW = "LOW"
SAR_PENDING = "PENDING_NCA_REVIEW"
FAILURE_REASON = "null_on_mandatory_field"
REVIEW_PENDING = "PENDING"
REVIEW_RECOVERED = "RECOVERED"
