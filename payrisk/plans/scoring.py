"""Risk scoring, pseudonymisation, routing and rule-set jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import rules as rules_fn
from payrisk.functions.hashing import hash_pii as hash_columns
from payrisk.operators import dedup, quality, rulesets, sar, velocity
from payrisk.plans import common
from payrisk.schema import FLAG_COLUMNS
from payrisk.sources.tables import read_table

DEFAULT_VELOCITY_THRESHOLD = 20
SCORE_OUTPUT = ["transaction_id", "sequence_number", "amount_gbp", *FLAG_COLUMNS, "risk_score", "risk_label"]


def score_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row scored with the five default weighted rules."""
    return rules_fn.score_transactions(common.feed(spark, base_dir)).select(*SCORE_OUTPUT)


def hash_pii(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """Every landed row with account id and both IBANs replaced by salted SHA-256."""
    return hash_columns(common.feed(spark, base_dir), salt).select(
        "transaction_id", "sequence_number", "account_id_hash", "iban_hash", "counterparty_iban_hash",
        "amount_gbp", "event_timestamp",
    )


def high_value_filter(spark: SparkSession, base_dir: str, threshold_gbp: float = 5000.0) -> DataFrame:
    """Valid rows at or above the high-value threshold (the due-diligence feed)."""
    rows = quality.high_value_rows(common.valid_feed(spark, base_dir), threshold_gbp)
    return rows.select("transaction_id", "account_id", "amount_gbp", "transaction_type", "event_timestamp",
                       "sequence_number")


def _rule_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "risk_rule_sets")


def effective_rule_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active rule set with defaults filled in, as scoring will use it."""
    return rulesets.effective_rule_set(_rule_sets(spark, base_dir))


def configured_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row scored under the active rule set."""
    active = rulesets.active_rule_set(_rule_sets(spark, base_dir))
    return rulesets.configured_scoring(common.feed(spark, base_dir), active).select(
        "transaction_id", "sequence_number", "rule_set_id", *FLAG_COLUMNS, "risk_score", "risk_label"
    )


def velocity_score(spark: SparkSession, base_dir: str, interval: str = "1 hour") -> DataFrame:
    """Payments scored with a sixth flag: more payments of the account in the trailing interval than allowed.

    The flag's threshold and weight are those stored for the active rule set, by
    default 20 payments and a weight of 0, which leaves the five-flag score as it is.
    """
    active = rulesets.active_rule_set(_rule_sets(spark, base_dir))
    limits = read_table(spark, base_dir, "velocity_rules").filter(F.col("rule_set_id") == active.rule_set_id).first()
    threshold, weight = (limits["velocity_threshold"], limits["velocity_flag_weight"]) if limits else (None, None)
    rows = quality.valid_rows(dedup.deduplicate(common.feed(spark, base_dir), keep_null_keys=False))
    base = rows.withColumn("_five_flags", rules_fn.weighted_flags(active, rules_fn.flag_columns(active)))
    fast = F.col("velocity_count") > F.lit(DEFAULT_VELOCITY_THRESHOLD if threshold is None else threshold)
    flagged = velocity.account_velocity(base, interval, keep=["_five_flags"]).withColumn(
        "risk_velocity", F.when(fast, 1.0).otherwise(0.0)
    )
    score = F.round(F.col("_five_flags") + F.col("risk_velocity") * F.lit(float(weight or 0.0)), 4)
    return flagged.withColumn("risk_score", score).select(
        "transaction_id",
        F.lit(active.rule_set_id).cast("bigint").alias("rule_set_id"),
        "velocity_count",
        "risk_velocity",
        "risk_score",
        rules_fn.label_expr(F.col("risk_score"), active).alias("risk_label"),
    )


def rule_set_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts and value of the valid feed under every stored rule-set version."""
    versions = rulesets.load_rule_sets(_rule_sets(spark, base_dir))
    return rulesets.rule_set_backtest(common.valid_feed(spark, base_dir), versions)


def rule_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How labels move from the default rules to the active rule set."""
    active = rulesets.active_rule_set(_rule_sets(spark, base_dir))
    return rulesets.rule_change_impact(common.valid_feed(spark, base_dir), active)


def flag_combination_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows per combination of the five flags, with its score and label."""
    return rulesets.flag_combination_profile(rules_fn.score_transactions(common.valid_feed(spark, base_dir)))


def sar_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored valid rows routed to the SAR side, stamped with the trigger time."""
    routed, _ = sar.route_sar(rules_fn.score_transactions(common.valid_feed(spark, base_dir)))
    return routed.select("transaction_id", "sequence_number", "risk_score", "risk_label", "sar_triggered_at")


def standard_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored valid rows that are not SAR-eligible."""
    _, standard = sar.route_sar(rules_fn.score_transactions(common.valid_feed(spark, base_dir)))
    return standard.select("transaction_id", "sequence_number", "risk_score", "risk_label")


SCORE_TRANSACTIONS_SQL = f"""
WITH src AS (SELECT * FROM transactions), scored AS ({common.SCORED_SQL})
SELECT transaction_id, sequence_number, amount_gbp, risk_high_value, risk_international, risk_merchant_category,
       risk_geo_mismatch, risk_round_amount, risk_score, {common.LABEL_SQL} AS risk_label
FROM scored
"""

HASH_PII_SQL = """
SELECT transaction_id, sequence_number, sha256(account_id || 'test-salt') AS account_id_hash,
       sha256(iban || 'test-salt') AS iban_hash, sha256(counterparty_iban || 'test-salt') AS counterparty_iban_hash,
       amount_gbp, event_timestamp
FROM transactions
"""

HIGH_VALUE_FILTER_SQL = f"""
SELECT transaction_id, account_id, amount_gbp, transaction_type, event_timestamp, sequence_number
FROM transactions WHERE {common.VALID_FILTER_SQL} AND amount_gbp >= 5000.0
"""

FLAG_COMBINATION_PROFILE_SQL = f"""
WITH src AS (SELECT * FROM transactions WHERE {common.VALID_FILTER_SQL}), scored AS ({common.SCORED_SQL})
SELECT concat(risk_high_value::INT, risk_international::INT, risk_merchant_category::INT,
              risk_geo_mismatch::INT, risk_round_amount::INT) AS flags,
       risk_score, {common.LABEL_SQL} AS risk_label, count(*)::BIGINT AS transaction_count
FROM scored GROUP BY ALL
"""

STANDARD_ROUTE_SQL = f"""
WITH src AS (SELECT * FROM transactions WHERE {common.VALID_FILTER_SQL}), scored AS ({common.SCORED_SQL})
SELECT transaction_id, sequence_number, risk_score, {common.LABEL_SQL} AS risk_label
FROM scored WHERE risk_score < 0.6
"""

EFFECTIVE_RULE_SET_SQL = """
SELECT rule_set_id, version,
  coalesce(high_value_threshold_gbp, 5000.0) AS high_value_threshold_gbp,
  coalesce(sar_score_threshold, 0.6) AS sar_score_threshold,
  coalesce(edd_score_threshold, 0.4) AS edd_score_threshold,
  coalesce(weights.high_value_weight, 0.35) AS high_value_weight,
  coalesce(weights.international_weight, 0.20) AS international_weight,
  coalesce(weights.high_risk_category_weight, 0.20) AS high_risk_category_weight,
  coalesce(weights.velocity_weight, 0.15) AS round_amount_weight,
  coalesce(weights.geo_mismatch_weight, 0.10) AS geo_mismatch_weight,
  list_sort(coalesce(high_risk_merchant_categories, ['CRYPTO','GAMBLING','MONEY_TRANSFER','WIRE_TRANSFER',
    'PREPAID_CARDS','FOREIGN_EXCHANGE','JEWELLERY'])) AS high_risk_merchant_categories,
  list_sort(coalesce(high_risk_countries, ['KP','IR','MM','BY','RU','SY','CU','VE','YE','LY','SO','SD']))
    AS high_risk_countries
FROM risk_rule_sets WHERE is_active
"""

CONFIGURED_SCORING_SQL = f"""
WITH r AS ({common.RULE_VALUES_SQL}),
flagged AS (
  SELECT t.transaction_id, t.sequence_number, r.*, {common.CONFIGURED_FLAGS_SQL}
  FROM transactions t, r WHERE r.is_active
),
scored AS (SELECT *, {common.CONFIGURED_SCORE_SQL} AS s FROM flagged)
SELECT transaction_id, sequence_number, rule_set_id, risk_high_value, risk_international, risk_merchant_category,
       risk_geo_mismatch, risk_round_amount, s AS risk_score,
       {common.CONFIGURED_LABEL_SQL.replace("r.", "")} AS risk_label
FROM scored
"""

RULE_SET_BACKTEST_SQL = f"""
WITH r AS ({common.RULE_VALUES_SQL}),
flagged AS (
  SELECT t.amount_gbp, r.*, {common.CONFIGURED_FLAGS_SQL}
  FROM (SELECT * FROM transactions WHERE {common.VALID_FILTER_SQL}) t, r
),
scored AS (SELECT *, {common.CONFIGURED_SCORE_SQL} AS s FROM flagged)
SELECT rule_set_id, version, {common.CONFIGURED_LABEL_SQL.replace("r.", "")} AS risk_label,
       count(*)::BIGINT AS transaction_count, sum(amount_gbp) AS total_amount_gbp
FROM scored GROUP BY ALL
"""

RULE_CHANGE_IMPACT_SQL = f"""
WITH src AS (SELECT * FROM transactions WHERE {common.VALID_FILTER_SQL}),
base AS ({common.SCORED_SQL}),
r AS ({common.RULE_VALUES_SQL}),
flagged AS (
  SELECT t.amount_gbp, {common.LABEL_SQL.replace("risk_score", "t.risk_score")} AS default_label, r.*,
         {common.CONFIGURED_FLAGS_SQL}
  FROM base t, r WHERE r.is_active
),
scored AS (SELECT *, {common.CONFIGURED_SCORE_SQL} AS s FROM flagged)
SELECT default_label, {common.CONFIGURED_LABEL_SQL.replace("r.", "")} AS active_label,
       count(*)::BIGINT AS transaction_count, sum(amount_gbp) AS total_amount_gbp
FROM scored GROUP BY ALL
"""

# The SAR side of routing, without `sar_triggered_at`.
SAR_ROUTE_VALUES_SQL = f"""
WITH src AS (SELECT * FROM transactions WHERE {common.VALID_FILTER_SQL}), scored AS ({common.SCORED_SQL})
SELECT transaction_id, sequence_number, risk_score, 'SAR_ELIGIBLE' AS risk_label
FROM scored WHERE risk_score >= 0.6
"""
