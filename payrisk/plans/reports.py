"""KPI, account and network reports over the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions import rules as rules_fn
from payrisk.operators import accounts, graph, kpis, patterns, velocity
from payrisk.operators.dedup import deduplicate
from payrisk.operators.quality import valid_rows
from payrisk.plans import common
from payrisk.schema import KPI_COLUMNS
from payrisk.sources.tables import read_table


def scored_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules_fn.score_transactions(common.valid_feed(spark, base_dir))


def hourly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly KPIs per payment type and risk label over the valid feed (no de-duplication)."""
    return kpis.hourly_kpis(scored_valid(spark, base_dir)).select(*KPI_COLUMNS)


def kpi_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly KPIs rounded for display with a red/amber/green status, newest hour first."""
    return kpis.kpi_dashboard(kpis.hourly_kpis(scored_valid(spark, base_dir)))


def executive_summary(spark: SparkSession, base_dir: str, as_of: str = kpis.DEFAULT_AS_OF) -> DataFrame:
    """Daily summary of the dashboard's buckets from 24 hours before `as_of`."""
    return kpis.executive_summary(kpis.kpi_dashboard(kpis.hourly_kpis(scored_valid(spark, base_dir))), as_of)


def executive_summary_weighted(spark: SparkSession, base_dir: str, as_of: str = kpis.DEFAULT_AS_OF) -> DataFrame:
    """Daily summary over [as_of - 24h, as_of) with a count-weighted mean score."""
    return kpis.executive_summary_weighted(kpis.hourly_kpis(scored_valid(spark, base_dir)), as_of)


def daily_kpi_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals by type and label, with subtotals and a grand total, over silver."""
    return kpis.daily_kpi_rollup(common.silver_unhashed(spark, base_dir))


def approx_hourly_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly approximate distinct accounts and devices per payment type."""
    return kpis.approx_hourly_reach(common.valid_feed(spark, base_dir))


def amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily approximate amount quantiles per payment type over de-duplicated rows that are valid."""
    return kpis.amount_quantiles(valid_rows(deduplicate(common.feed(spark, base_dir), keep_null_keys=False)))


def account_risk_summary(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """Per hashed account: payments, value, SAR payments, top score, first and last payment."""
    return accounts.account_risk_summary(common.silver(spark, base_dir, salt))


def top_risky_accounts(spark: SparkSession, base_dir: str, k: int = 100, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """The k hashed accounts with the largest SAR-eligible value."""
    return accounts.top_risky_accounts(common.silver(spark, base_dir, salt), k)


def _payee_silver(spark: SparkSession, base_dir: str, salt: str) -> DataFrame:
    rows = common.silver(spark, base_dir, salt, keep_raw_flags=True)
    return rows.filter("_payee_iban_ok")


def counterparty_exposure(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """Per payee IBAN hash: distinct payers, payments, value and SAR payments."""
    return accounts.counterparty_exposure(_payee_silver(spark, base_dir, salt))


def approx_counterparty_exposure(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """Counterparty exposure with a HyperLogLog distinct-payer count."""
    return accounts.counterparty_exposure(_payee_silver(spark, base_dir, salt), approximate=True)


def segment_risk_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and value per account segment, account type and risk label."""
    return accounts.segment_risk_mix(common.silver_unhashed(spark, base_dir), read_table(spark, base_dir, "accounts"))


def mule_network_components(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """Connected payment networks of hashed IBANs, with size and internal payments."""
    return graph.mule_network_components(common.silver(spark, base_dir, salt, keep_raw_flags=True))


def account_velocity(spark: SparkSession, base_dir: str, interval: str = "1 hour") -> DataFrame:
    """Per payment: its account's payment count and value over the trailing interval."""
    rows = valid_rows(deduplicate(common.feed(spark, base_dir), keep_null_keys=False))
    return velocity.account_velocity(rows, interval)


def mule_passthrough(
    spark: SparkSession, base_dir: str, threshold_gbp: float = 5000.0, interval: str = "24 hours",
    salt: str = common.DEFAULT_SALT,
) -> DataFrame:
    """High-value payments whose receiver sends money on within the interval."""
    silver = common.silver(spark, base_dir, salt, keep_raw_flags=True)
    return patterns.mule_passthrough(silver, threshold_gbp, interval)


def linked_payments(
    spark: SparkSession, base_dir: str, threshold_gbp: float = 5000.0, gap: str = "24 hours",
    salt: str = common.DEFAULT_SALT,
) -> DataFrame:
    """Payments between the same two parties, each below the threshold, that reach it together."""
    silver = common.silver(spark, base_dir, salt, keep_raw_flags=True)
    return patterns.linked_payments(silver, threshold_gbp, gap)


def first_payee_payments(
    spark: SparkSession, base_dir: str, threshold_gbp: float = 5000.0, salt: str = common.DEFAULT_SALT
) -> DataFrame:
    """High-value payments to a payee that the account has never paid before."""
    return patterns.first_payee_payments(common.silver(spark, base_dir, salt, keep_raw_flags=True), threshold_gbp)


DAILY_KPI_ROLLUP_SQL = f"""
WITH {common.SILVER_CTE_SQL},
dated AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(event_timestamp) / 86400) AS INTEGER) AS report_date
          FROM silver)
SELECT (3 - grouping(report_date) - grouping(transaction_type) - grouping(risk_label))::INT AS level,
       report_date, transaction_type, risk_label, count(*)::BIGINT AS payment_count,
       sum(amount_gbp) AS total_amount_gbp,
       count(*) FILTER (WHERE risk_label = 'SAR_ELIGIBLE')::BIGINT AS sar_payments
FROM dated GROUP BY ROLLUP (report_date, transaction_type, risk_label)
"""

ACCOUNT_RISK_SUMMARY_SQL = f"""
WITH {common.SILVER_CTE_SQL}
SELECT sha256(account_id || 'test-salt') AS account_id_hash, count(*)::BIGINT AS payment_count,
       sum(amount_gbp) AS total_amount_gbp,
       count(*) FILTER (WHERE risk_label = 'SAR_ELIGIBLE')::BIGINT AS sar_payments,
       max(risk_score) AS max_risk_score, min(event_timestamp) AS first_payment_at,
       max(event_timestamp) AS last_payment_at
FROM silver GROUP BY 1
"""

TOP_RISKY_ACCOUNTS_SQL = f"""
WITH {common.SILVER_CTE_SQL},
per_account AS (
  SELECT sha256(account_id || 'test-salt') AS account_id_hash,
         sum(CASE WHEN amount_gbp::VARCHAR = 'nan' THEN 0.0 ELSE amount_gbp END) AS sar_amount_gbp,
         count(*)::BIGINT AS sar_payments
  FROM silver WHERE risk_label = 'SAR_ELIGIBLE' GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY sar_amount_gbp DESC, account_id_hash))::INT AS rank,
       account_id_hash, sar_amount_gbp, sar_payments
FROM per_account ORDER BY rank LIMIT 100
"""

COUNTERPARTY_EXPOSURE_SQL = f"""
WITH {common.SILVER_CTE_SQL}
SELECT sha256(counterparty_iban || 'test-salt') AS counterparty_iban_hash,
       count(DISTINCT account_id)::BIGINT AS distinct_payers, count(*)::BIGINT AS payment_count,
       sum(amount_gbp) AS total_amount_gbp,
       count(*) FILTER (WHERE risk_label = 'SAR_ELIGIBLE')::BIGINT AS sar_payments
FROM silver WHERE counterparty_iban IS NOT NULL AND counterparty_iban <> '' GROUP BY 1
"""

SEGMENT_RISK_MIX_SQL = f"""
WITH {common.SILVER_CTE_SQL}
SELECT a.risk_segment, a.account_type, s.risk_label, count(*)::BIGINT AS payment_count,
       sum(s.amount_gbp) AS total_amount_gbp
FROM silver s LEFT JOIN accounts a ON s.account_id = a.account_id
GROUP BY ALL
"""

ACCOUNT_VELOCITY_SQL = f"""
WITH dedup AS (
  SELECT * FROM transactions WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY enqueued_time, sequence_number) = 1
),
rows AS (SELECT * FROM dedup WHERE {common.VALID_FILTER_SQL})
SELECT transaction_id, account_id, event_timestamp,
  count(*) OVER w AS velocity_count, sum(amount_gbp) OVER w AS velocity_amount_gbp
FROM rows
WINDOW w AS (PARTITION BY account_id ORDER BY event_timestamp
             RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""

MULE_PASSTHROUGH_SQL = f"""
WITH {common.SILVER_CTE_SQL},
finite AS (SELECT * FROM silver WHERE amount_gbp::VARCHAR NOT IN ('nan', 'inf', '-inf')),
passed AS (
  SELECT i.transaction_id, count(*)::BIGINT AS onward_count, sum(o.amount_gbp::DECIMAL(38, 12))::DOUBLE AS onward_amount_gbp,
         min(o.event_timestamp) AS first_onward_at
  FROM finite i JOIN finite o ON o.iban = i.counterparty_iban
    AND o.event_timestamp > i.event_timestamp AND o.event_timestamp <= i.event_timestamp + INTERVAL 24 HOUR
  WHERE i.amount_gbp >= 5000 AND i.counterparty_iban <> '' AND o.amount_gbp > 0
  GROUP BY 1
)
SELECT transaction_id, sha256(counterparty_iban || 'test-salt') AS receiver_iban_hash, event_timestamp, amount_gbp,
       onward_count, onward_amount_gbp, onward_amount_gbp / amount_gbp AS onward_share, first_onward_at
FROM passed JOIN finite USING (transaction_id)
"""

LINKED_PAYMENTS_SQL = f"""
WITH {common.SILVER_CTE_SQL},
small AS (
  SELECT *, lag(event_timestamp) OVER w AS before FROM silver
  WHERE amount_gbp > 0 AND amount_gbp < 5000 AND counterparty_iban <> ''
  WINDOW w AS (PARTITION BY account_id, counterparty_iban ORDER BY event_timestamp)
),
runs AS (
  SELECT *, count(*) FILTER (WHERE event_timestamp > before + INTERVAL 24 HOUR)
    OVER (PARTITION BY account_id, counterparty_iban ORDER BY event_timestamp) AS run
  FROM small
)
SELECT sha256(account_id || 'test-salt') AS account_id_hash, sha256(counterparty_iban || 'test-salt') AS counterparty_iban_hash,
       min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*)::BIGINT AS payment_count,
       sum(round(amount_gbp::DECIMAL(38, 12), 2))::DOUBLE AS total_amount_gbp
FROM runs GROUP BY account_id, counterparty_iban, run
HAVING count(*) > 1 AND sum(round(amount_gbp::DECIMAL(38, 12), 2)) >= 5000
"""

_DASHBOARD_CTE_SQL = f"""src AS (SELECT * FROM transactions WHERE {common.VALID_FILTER_SQL}),
scored AS ({common.SCORED_SQL}),
labelled AS (SELECT *, {common.LABEL_SQL} AS risk_label FROM scored),
{common.KPI_CTE_SQL}"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH {_DASHBOARD_CTE_SQL},
dash AS (
  SELECT hour_bucket, transaction_count, round(total_amount_gbp, 2) AS total_amount_gbp,
         round(max_amount_gbp, 2) AS max_amount_gbp, round(avg_risk_score, 4) AS avg_risk_score, sar_count
  FROM kpis
)
SELECT DATE '1970-01-01' + CAST(floor(epoch(hour_bucket) / 86400) AS INTEGER) AS report_date,
       sum(transaction_count)::BIGINT AS total_transactions, round(sum(total_amount_gbp), 2) AS total_value_gbp,
       sum(sar_count)::BIGINT AS total_sar_events,
       round(sum(sar_count) * 100.0 / nullif(sum(transaction_count), 0), 4)::DOUBLE AS sar_rate_pct,
       round(avg(avg_risk_score), 4) AS avg_risk_score, max(max_amount_gbp) AS max_single_txn_gbp
FROM dash WHERE hour_bucket >= TIMESTAMPTZ '2024-01-29 12:30:00+00'
GROUP BY 1 ORDER BY 1 DESC
"""

EXECUTIVE_SUMMARY_WEIGHTED_SQL = f"""
WITH {_DASHBOARD_CTE_SQL}
SELECT DATE '1970-01-01' + CAST(floor(epoch(hour_bucket) / 86400) AS INTEGER) AS report_date,
       sum(transaction_count)::BIGINT AS total_transactions, round(sum(round(total_amount_gbp, 2)), 2)
         AS total_value_gbp,
       sum(sar_count)::BIGINT AS total_sar_events,
       round(sum(sar_count) * 100.0 / nullif(sum(transaction_count), 0), 4)::DOUBLE AS sar_rate_pct,
       round(sum(avg_risk_score * transaction_count) / sum(transaction_count), 4) AS avg_risk_score,
       max(round(max_amount_gbp, 2)) AS max_single_txn_gbp
FROM kpis
WHERE hour_bucket >= TIMESTAMPTZ '2024-01-29 12:30:00+00' AND hour_bucket < TIMESTAMPTZ '2024-01-30 12:30:00+00'
GROUP BY 1 ORDER BY 1 DESC
"""

# KPI values without the run timestamp, which no second computation can reproduce.
HOURLY_KPI_VALUES_SQL = f"""
WITH {_DASHBOARD_CTE_SQL}
SELECT hour_bucket, transaction_type, risk_label, transaction_count::BIGINT AS transaction_count, total_amount_gbp,
       CASE WHEN nans > 0 THEN 'NaN'::DOUBLE ELSE cents / 100.0 / n END AS avg_amount_gbp, max_amount_gbp,
       avg_risk_score, sar_count::BIGINT AS sar_count
FROM kpis
"""

# Dashboard values without the run timestamp; the status compares the exact mean in integer units.
KPI_DASHBOARD_VALUES_SQL = f"""
WITH {_DASHBOARD_CTE_SQL.replace(
    "avg(risk_score) AS avg_risk_score,",
    "avg(risk_score) AS avg_risk_score, sum(round(risk_score * 10000))::BIGINT AS score_units,")}
SELECT hour_bucket, transaction_type, risk_label, transaction_count::BIGINT AS transaction_count,
       round(total_amount_gbp, 2) AS total_amount_gbp, {common.ROUNDED_MEAN_SQL} AS avg_amount_gbp,
       round(max_amount_gbp, 2) AS max_amount_gbp, round(avg_risk_score, 4) AS avg_risk_score,
       sar_count::BIGINT AS sar_count,
       CASE WHEN score_units >= 6000 * n THEN 'Red' WHEN score_units >= 4000 * n THEN 'Amber' ELSE 'Green' END
         AS rag_status
FROM kpis
"""

FIRST_PAYEE_PAYMENTS_SQL = f"""
WITH {common.SILVER_CTE_SQL},
paid AS (SELECT * FROM silver WHERE counterparty_iban <> ''),
firsts AS (SELECT account_id, counterparty_iban, min(event_timestamp) AS event_timestamp FROM paid GROUP BY ALL)
SELECT p.transaction_id, sha256(p.account_id || 'test-salt') AS account_id_hash,
       sha256(p.counterparty_iban || 'test-salt') AS counterparty_iban_hash, p.event_timestamp, p.amount_gbp,
       (SELECT count(*) FROM firsts o WHERE o.counterparty_iban = p.counterparty_iban
          AND o.event_timestamp < p.event_timestamp)::BIGINT AS other_payers,
       (SELECT min(o.event_timestamp) FROM firsts o WHERE o.counterparty_iban = p.counterparty_iban) AS payee_first_paid_at
FROM paid p JOIN firsts USING (account_id, counterparty_iban, event_timestamp)
WHERE p.amount_gbp >= 5000 AND p.amount_gbp::VARCHAR NOT IN ('nan', 'inf')
"""
