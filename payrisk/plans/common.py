"""Shared loading steps: the landed feed, envelopes, silver and the SAR queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import rules as rules_fn
from payrisk.functions.decode import decode_envelopes
from payrisk.functions.hashing import hash_pii
from payrisk.operators import dedup, quality
from payrisk.schema import FEED_COLUMNS
from payrisk.sources.tables import read_table

DEFAULT_SALT = "test-salt"


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transactions").select(*FEED_COLUMNS)


def valid_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.valid_rows(feed(spark, base_dir))


def envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payment_messages")


def decoded(spark: SparkSession, base_dir: str, keep_publisher: bool = False) -> DataFrame:
    keep = ["enqueued_time", "stream_offset", "sequence_number"] + (["publisher"] if keep_publisher else [])
    return decode_envelopes(envelopes(spark, base_dir), keep=keep)


def raw_iban_flags(df: DataFrame) -> DataFrame:
    """Mark rows whose raw payer / payee IBAN is neither NULL nor empty (before hashing)."""
    return df.withColumns(
        {
            "_payer_iban_ok": F.coalesce(F.col("iban") != F.lit(""), F.lit(False)),
            "_payee_iban_ok": F.coalesce(F.col("counterparty_iban") != F.lit(""), F.lit(False)),
        }
    )


def silver(spark: SparkSession, base_dir: str, salt: str = DEFAULT_SALT, keep_raw_flags: bool = False) -> DataFrame:
    """Silver from the landed feed: valid rows, one per transaction id, hashed and scored."""
    rows = dedup.deduplicate(valid_feed(spark, base_dir), keep_null_keys=False)
    if keep_raw_flags:
        rows = raw_iban_flags(rows)
    return rules_fn.score_transactions(hash_pii(rows, salt))


def silver_unhashed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, de-duplicated and scored rows, still holding account ids (for account joins)."""
    return rules_fn.score_transactions(dedup.deduplicate(valid_feed(spark, base_dir), keep_null_keys=False))


# Reference SQL (DuckDB dialect) over tables registered under their own names,
# used by the tests as an independent statement of what the jobs compute.
VALID_FILTER_SQL = """transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount_gbp IS NOT NULL
  AND transaction_type IS NOT NULL AND event_timestamp IS NOT NULL"""

# The five default flags, the rounded score and the label, over a row source `src`.
SCORED_SQL = """SELECT *,
  round(risk_high_value * 0.35 + risk_international * 0.20 + risk_merchant_category * 0.20
        + risk_geo_mismatch * 0.10 + risk_round_amount * 0.15, 4) AS risk_score
FROM (
  SELECT *,
    (CASE WHEN amount_gbp >= 5000 THEN 1 ELSE 0 END)::DOUBLE AS risk_high_value,
    (CASE WHEN is_international OR country_code IN ('KP','IR','MM','BY','RU','SY','CU','VE','YE','LY','SO','SD')
          THEN 1 ELSE 0 END)::DOUBLE AS risk_international,
    (CASE WHEN upper(merchant_category) IN ('CRYPTO','GAMBLING','MONEY_TRANSFER','WIRE_TRANSFER','PREPAID_CARDS',
          'FOREIGN_EXCHANGE','JEWELLERY') THEN 1 ELSE 0 END)::DOUBLE AS risk_merchant_category,
    (CASE WHEN ip_country IS NOT NULL AND country_code IS NOT NULL AND ip_country <> country_code
          THEN 1 ELSE 0 END)::DOUBLE AS risk_geo_mismatch,
    (CASE WHEN amount_gbp >= 1000 AND amount_gbp % 1000 = 0 THEN 1 ELSE 0 END)::DOUBLE AS risk_round_amount
  FROM src
)"""

LABEL_SQL = """CASE WHEN risk_score >= 0.6 THEN 'SAR_ELIGIBLE' WHEN risk_score >= 0.4 THEN 'ENHANCED_DUE_DILIGENCE'
  WHEN risk_score >= 0.2 THEN 'ELEVATED' ELSE 'LOW' END"""

# Silver: valid rows, earliest arrival per id, scored and labelled.
SILVER_CTE_SQL = f"""valid AS (SELECT * FROM transactions WHERE {VALID_FILTER_SQL}),
src AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY enqueued_time, sequence_number) = 1
),
scored AS ({SCORED_SQL}),
silver AS (SELECT *, {LABEL_SQL} AS risk_label FROM scored)"""

# Hourly KPIs over `labelled` rows (unrounded), as the gold table holds them.
KPI_CTE_SQL = """kpis AS (
  SELECT to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS hour_bucket, transaction_type, risk_label,
         count(transaction_id) AS transaction_count, sum(amount_gbp) AS total_amount_gbp,
         max(amount_gbp) AS max_amount_gbp, avg(risk_score) AS avg_risk_score,
         count(*) FILTER (WHERE risk_label = 'SAR_ELIGIBLE') AS sar_count,
         sum(CASE WHEN amount_gbp::VARCHAR = 'nan' THEN 0 ELSE round(amount_gbp * 100) END)::HUGEINT AS cents,
         count(*) FILTER (WHERE amount_gbp::VARCHAR = 'nan') AS nans, count(*) AS n
  FROM labelled GROUP BY ALL
)"""

# Mean amount of a KPI group rounded half up (away from zero) to whole pence, in integers.
ROUNDED_MEAN_SQL = """CASE WHEN nans > 0 THEN 'NaN'::DOUBLE
  ELSE sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 END"""

# SAR queue over silver: SAR-eligible rows with the latest analyst status, else pending.
SAR_QUEUE_CTE_SQL = """current_status AS (
  SELECT transaction_id, upper(trim(sar_status)) AS decided_status FROM sar_decisions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, decision_id DESC) = 1
),
queue AS (
  SELECT s.*, coalesce(c.decided_status, 'PENDING_NCA_REVIEW') AS queue_status
  FROM silver s LEFT JOIN current_status c ON s.transaction_id = c.transaction_id
  WHERE s.risk_label = 'SAR_ELIGIBLE'
)"""

# Rule-set values with defaults filled in, one row per stored version.
RULE_VALUES_SQL = """SELECT rule_set_id, version, is_active,
  coalesce(high_value_threshold_gbp, 5000.0) AS thr, coalesce(sar_score_threshold, 0.6) AS sar_thr,
  coalesce(edd_score_threshold, 0.4) AS edd_thr,
  coalesce(weights.high_value_weight, 0.35) AS w_hv, coalesce(weights.international_weight, 0.20) AS w_intl,
  coalesce(weights.high_risk_category_weight, 0.20) AS w_cat, coalesce(weights.geo_mismatch_weight, 0.10) AS w_geo,
  coalesce(weights.velocity_weight, 0.15) AS w_round,
  coalesce(high_risk_merchant_categories, ['CRYPTO','GAMBLING','MONEY_TRANSFER','WIRE_TRANSFER','PREPAID_CARDS',
    'FOREIGN_EXCHANGE','JEWELLERY']) AS cats,
  coalesce(high_risk_countries, ['KP','IR','MM','BY','RU','SY','CU','VE','YE','LY','SO','SD']) AS countries
FROM risk_rule_sets"""

# Label of a row `t` under rule values `r`.
CONFIGURED_LABEL_SQL = """CASE WHEN s >= r.sar_thr THEN 'SAR_ELIGIBLE' WHEN s >= r.edd_thr THEN 'ENHANCED_DUE_DILIGENCE'
  WHEN s >= 0.2 THEN 'ELEVATED' ELSE 'LOW' END"""

CONFIGURED_FLAGS_SQL = """(CASE WHEN t.amount_gbp >= r.thr THEN 1 ELSE 0 END)::DOUBLE AS risk_high_value,
  (CASE WHEN t.is_international OR list_contains(r.countries, t.country_code) THEN 1 ELSE 0 END)::DOUBLE
    AS risk_international,
  (CASE WHEN list_contains(r.cats, upper(t.merchant_category)) THEN 1 ELSE 0 END)::DOUBLE AS risk_merchant_category,
  (CASE WHEN t.ip_country IS NOT NULL AND t.country_code IS NOT NULL AND t.ip_country <> t.country_code
        THEN 1 ELSE 0 END)::DOUBLE AS risk_geo_mismatch,
  (CASE WHEN t.amount_gbp >= 1000 AND t.amount_gbp % 1000 = 0 THEN 1 ELSE 0 END)::DOUBLE AS risk_round_amount"""

CONFIGURED_SCORE_SQL = """round(risk_high_value * w_hv + risk_international * w_intl + risk_merchant_category * w_cat
  + risk_geo_mismatch * w_geo + risk_round_amount * w_round, 4)"""
