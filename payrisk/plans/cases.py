"""SAR queue, analyst decisions, backlog, SLA and the learned outcome model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import rules as rules_fn
from payrisk.functions.hashing import hash_pii
from payrisk.operators import model, sar
from payrisk.operators.trail import money_trail
from payrisk.plans import common
from payrisk.schema import LABEL_SAR, SAR_PENDING, SAR_QUEUE_COLUMNS
from payrisk.sources.tables import new_run_dir, read_table

DEFAULT_AS_OF = "2024-01-30T12:30:00Z"


def _decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sar_decisions")


def sar_queue(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """SAR-eligible valid rows (repeats included) in queue layout, pending review."""
    rows = rules_fn.score_transactions(hash_pii(common.valid_feed(spark, base_dir), salt))
    return sar.build_sar_queue(rows)


def sar_count(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """Number of SAR queue entries a gold run produces."""
    return sar_queue(spark, base_dir, salt).agg(F.count(F.lit(1)).alias("sar_count"))


def apply_sar_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current review status of each case from the analysts' decision history."""
    return sar.current_decisions(_decisions(spark, base_dir))


def sar_queue_refresh(
    spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT, queue_dir: str | None = None
) -> DataFrame:
    """The SAR queue after upserting de-duplicated silver, with analyst statuses applied.

    `queue_dir` holds the queue of earlier runs, whose entries keep their trigger
    times and statuses; without it this is the first run.
    """
    queued = spark.read.parquet(queue_dir) if queue_dir else None
    silver = common.silver(spark, base_dir, salt)
    return sar.refresh_sar_queue(silver, _decisions(spark, base_dir), queued).select(*SAR_QUEUE_COLUMNS)


def pending_sars(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """Queue entries still pending national-agency review, newest trigger first."""
    return sar.pending_sars(sar_queue_refresh(spark, base_dir, salt))


def sar_backlog(
    spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, threshold: int = 100, deadline: str = "60 minutes"
) -> DataFrame:
    """Pending and overdue SAR entries at `as_of`, and whether the backlog alert fires."""
    entries = common.silver_unhashed(spark, base_dir).filter(F.col("risk_label") == F.lit("SAR_ELIGIBLE"))
    return sar.sar_backlog(entries, _decisions(spark, base_dir), as_of, threshold, deadline)


def sar_sla_breaches(spark: SparkSession, base_dir: str, deadline: str = "60 minutes") -> DataFrame:
    """Cases not submitted within the deadline after the payment."""
    queue = sar_queue_refresh(spark, base_dir)
    return sar.sar_sla_breaches(queue, _decisions(spark, base_dir), deadline)


def daily_sar_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment date and type: SAR cases, value and analyst outcomes."""
    return sar.daily_sar_report(sar_queue_refresh(spark, base_dir))


def reported_money_trail(
    spark: SparkSession, base_dir: str, threshold_gbp: float = 5000.0, interval: str = "24 hours",
    salt: str = common.DEFAULT_SALT,
) -> DataFrame:
    """Transfers reported as suspicious, and all later ones that pass their money on."""
    silver = common.silver(spark, base_dir, salt, keep_raw_flags=True)
    reported = sar.current_decisions(_decisions(spark, base_dir)).filter("sar_status = 'SUBMITTED'")
    return money_trail(silver, reported, new_run_dir(spark, "money-trail"), threshold_gbp, interval)


def trace_sar_accounts(spark: SparkSession, base_dir: str, salt: str = common.DEFAULT_SALT) -> DataFrame:
    """SAR entries linked to the accounts whose salted IBAN hash matches (needs the salt)."""
    accounts = hash_pii(read_table(spark, base_dir, "accounts"), salt, columns=["iban"])
    return sar.trace_sar_accounts(sar_queue_refresh(spark, base_dir, salt), accounts)


def _pending_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """SAR-eligible silver rows that no analyst has decided on, with their raw account ids."""
    entries = common.silver_unhashed(spark, base_dir).filter(F.col("risk_label") == F.lit(LABEL_SAR))
    status = sar.current_decisions(_decisions(spark, base_dir)).select("transaction_id", "sar_status")
    pending = F.coalesce("sar_status", F.lit(SAR_PENDING)) == F.lit(SAR_PENDING)
    return entries.join(status, "transaction_id", "left").filter(pending)


def sar_reports(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reports to file on pending cases, one for each paying account.

    They hold raw account ids, so they are written to a folder of their own and not beside the gold tables.
    """
    path = f"{output_dir or new_run_dir(spark, 'sar-reports')}/sar_reports"
    sar.sar_reports(_pending_cases(spark, base_dir), read_table(spark, base_dir, "accounts")).write.parquet(path)
    return spark.read.parquet(path)


def _examples(spark: SparkSession, base_dir: str) -> DataFrame:
    current = sar.current_decisions(_decisions(spark, base_dir))
    return model.outcome_examples(common.silver_unhashed(spark, base_dir), current)


def rule_weight_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic-regression weights of the five flags for predicting a submitted SAR."""
    coefficients, n = model.fit_outcome_model(_examples(spark, base_dir))
    return model.coefficient_table(spark, coefficients, n)


def sar_outcome_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending SAR cases with the learned probability that analysts submit them."""
    coefficients, _ = model.fit_outcome_model(_examples(spark, base_dir))
    cases = _pending_cases(spark, base_dir)
    prob = model.submit_probability(coefficients) if coefficients else F.lit(None).cast("double")
    return cases.select("transaction_id", "risk_score", prob.alias("submit_probability"))


def sar_model_evaluation(spark: SparkSession, base_dir: str, holdout_fraction_pct: int = 20) -> DataFrame:
    """Hold-out comparison of the learned model with the fixed default weights.

    Cases are split by a hash of their id (stable across runs): the learned model
    is fitted on the rest and both models are measured on the held-out cases.
    """
    examples = _examples(spark, base_dir).withColumn(
        "_holdout", F.pmod(F.xxhash64("transaction_id"), F.lit(100)) < F.lit(holdout_fraction_pct)
    )
    train = examples.filter(~F.col("_holdout"))
    test = examples.filter("_holdout")
    coefficients, n_train = model.fit_outcome_model(train)
    silver_scores = common.silver_unhashed(spark, base_dir).select("transaction_id", "risk_score")
    test_scored = test.join(silver_scores, "transaction_id")
    rows = []
    if coefficients:
        learned = model.binary_metrics(test_scored.withColumn("_p", model.submit_probability(coefficients)), "_p")
        rows.append(("learned_weights", n_train, learned))
    # The default rules predict a submission for SAR-eligible scores.
    default = model.binary_metrics(test_scored, "risk_score", threshold=0.6)
    # The default score ranks cases but is not a probability, so it has no log-loss.
    default["log_loss"] = None
    rows.append(("default_weights", 0, default))
    schema = (
        "model string, train_examples bigint, holdout_examples bigint, "
        "holdout_log_loss double, holdout_auc double, holdout_accuracy double"
    )
    return spark.createDataFrame(
        [(name, ntr, m["examples"], m["log_loss"], m["auc"], m["accuracy"]) for name, ntr, m in rows], schema
    )


APPLY_SAR_DECISIONS_SQL = """
SELECT transaction_id, upper(trim(sar_status)) AS sar_status, decided_at, decision_id, analyst_ref,
       decision_count, first_decided_at
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, decision_id DESC) AS rn,
    count(*) OVER (PARTITION BY transaction_id) AS decision_count,
    min(decided_at) OVER (PARTITION BY transaction_id) AS first_decided_at
  FROM sar_decisions
) WHERE rn = 1
"""

SAR_COUNT_SQL = f"""
WITH src AS (SELECT * FROM transactions WHERE {common.VALID_FILTER_SQL}), scored AS ({common.SCORED_SQL})
SELECT count(*)::BIGINT AS sar_count FROM scored WHERE risk_score >= 0.6
"""

SAR_BACKLOG_SQL = f"""
WITH {common.SILVER_CTE_SQL},
entries AS (
  SELECT transaction_id, event_timestamp FROM silver
  WHERE risk_label = 'SAR_ELIGIBLE' AND event_timestamp <= TIMESTAMPTZ '2024-01-30 12:30:00+00'
),
pending AS (
  SELECT * FROM entries e WHERE NOT EXISTS (
    SELECT 1 FROM sar_decisions d
    WHERE d.transaction_id = e.transaction_id AND d.decided_at <= TIMESTAMPTZ '2024-01-30 12:30:00+00')
)
SELECT TIMESTAMPTZ '2024-01-30 12:30:00+00' AS as_of, count(*)::BIGINT AS pending_count,
       count(*) FILTER (WHERE event_timestamp < TIMESTAMPTZ '2024-01-30 11:30:00+00')::BIGINT AS overdue_count,
       count(*) > 100 AS backlog_alert
FROM pending
"""

DAILY_SAR_REPORT_SQL = f"""
WITH {common.SILVER_CTE_SQL},
{common.SAR_QUEUE_CTE_SQL}
SELECT DATE '1970-01-01' + CAST(floor(epoch(event_timestamp) / 86400) AS INTEGER) AS report_date, transaction_type,
       count(*)::BIGINT AS sar_cases, round(sum(amount_gbp), 2) AS sar_value_gbp,
       count(*) FILTER (WHERE queue_status = 'SUBMITTED')::BIGINT AS submitted_cases,
       count(*) FILTER (WHERE queue_status = 'DISMISSED')::BIGINT AS dismissed_cases,
       count(*) FILTER (WHERE queue_status = 'PENDING_NCA_REVIEW')::BIGINT AS pending_cases
FROM queue GROUP BY ALL
"""

SAR_SLA_BREACHES_SQL = f"""
WITH {common.SILVER_CTE_SQL},
{common.SAR_QUEUE_CTE_SQL},
submitted AS (
  SELECT transaction_id, min(decided_at) AS submitted_at FROM sar_decisions
  WHERE upper(trim(sar_status)) = 'SUBMITTED' GROUP BY 1
)
SELECT q.transaction_id, q.event_timestamp, s.submitted_at,
       floor((epoch_us(s.submitted_at) - epoch_us(q.event_timestamp)) / 60000000)::BIGINT AS delay_minutes,
       CASE WHEN s.submitted_at IS NULL THEN 'NOT_SUBMITTED' ELSE 'LATE' END AS breach_kind
FROM queue q LEFT JOIN submitted s ON q.transaction_id = s.transaction_id
WHERE s.submitted_at IS NULL OR epoch_us(s.submitted_at) - epoch_us(q.event_timestamp) > 3600000000
"""

SAR_REPORTS_SQL = f"""
WITH {common.SILVER_CTE_SQL},
{common.SAR_QUEUE_CTE_SQL},
pending AS (SELECT * FROM queue WHERE queue_status = 'PENDING_NCA_REVIEW'),
grounds AS (
  SELECT account_id, list(DISTINCT flag ORDER BY flag) AS grounds
  FROM (UNPIVOT (SELECT account_id, risk_high_value, risk_international, risk_merchant_category, risk_geo_mismatch,
                        risk_round_amount FROM pending)
        ON COLUMNS(* EXCLUDE account_id) INTO NAME flag VALUE raised)
  WHERE raised = 1 GROUP BY 1
)
SELECT p.account_id, any_value(a.holder_ref) AS holder_ref, any_value(a.account_status) AS account_status,
       count(*)::BIGINT AS case_count, sum(p.amount_gbp) AS total_amount_gbp,
       list(p.transaction_id ORDER BY p.event_timestamp, p.transaction_id) AS transaction_ids,
       any_value(g.grounds) AS grounds, min(p.event_timestamp) + INTERVAL 60 MINUTE AS submit_by
FROM pending p JOIN grounds g USING (account_id) LEFT JOIN accounts a USING (account_id)
GROUP BY 1
"""

TRACE_SAR_ACCOUNTS_SQL = f"""
WITH {common.SILVER_CTE_SQL},
{common.SAR_QUEUE_CTE_SQL}
SELECT q.transaction_id, a.account_id, a.holder_ref, a.account_status, sha256(q.iban || 'test-salt') AS iban_hash,
       q.amount_gbp, q.queue_status AS sar_status
FROM queue q JOIN accounts a ON sha256(a.iban || 'test-salt') = sha256(q.iban || 'test-salt')
"""

# Queue values without the run timestamp `sar_triggered_at`.
SAR_QUEUE_REFRESH_VALUES_SQL = f"""
WITH {common.SILVER_CTE_SQL},
{common.SAR_QUEUE_CTE_SQL}
SELECT transaction_id, sha256(iban || 'test-salt') AS iban_hash,
       sha256(counterparty_iban || 'test-salt') AS counterparty_iban_hash, amount_gbp, transaction_type,
       merchant_category, country_code, event_timestamp, risk_score, risk_label, queue_status AS sar_status
FROM queue
"""

# The queue built from every valid row (repeats included), without `sar_triggered_at`.
SAR_QUEUE_VALUES_SQL = f"""
WITH src AS (SELECT * FROM transactions WHERE {common.VALID_FILTER_SQL}),
scored AS ({common.SCORED_SQL})
SELECT transaction_id, sha256(iban || 'test-salt') AS iban_hash,
       sha256(counterparty_iban || 'test-salt') AS counterparty_iban_hash, amount_gbp, transaction_type,
       merchant_category, country_code, event_timestamp, risk_score, 'SAR_ELIGIBLE' AS risk_label,
       'PENDING_NCA_REVIEW' AS sar_status
FROM scored WHERE risk_score >= 0.6
"""

# Pending entries of the refreshed queue, rounded for display, without `sar_triggered_at`.
PENDING_SARS_VALUES_SQL = f"""
WITH {common.SILVER_CTE_SQL},
{common.SAR_QUEUE_CTE_SQL}
SELECT transaction_id, sha256(iban || 'test-salt') AS iban_hash,
       sha256(counterparty_iban || 'test-salt') AS counterparty_iban_hash, round(amount_gbp, 2) AS amount_gbp,
       transaction_type, merchant_category, country_code, event_timestamp, round(risk_score, 4) AS risk_score,
       risk_label, queue_status AS sar_status
FROM queue WHERE queue_status = 'PENDING_NCA_REVIEW'
"""

REPORTED_MONEY_TRAIL_SQL = f"""
WITH RECURSIVE {common.SILVER_CTE_SQL},
transfers AS (
  SELECT * FROM silver WHERE amount_gbp > 0 AND amount_gbp::VARCHAR NOT IN ('nan', 'inf') AND counterparty_iban <> ''
),
reported AS (
  SELECT transaction_id FROM sar_decisions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, decision_id DESC) = 1
    AND upper(trim(sar_status)) = 'SUBMITTED'
),
steps AS (
  SELECT transaction_id, 0 AS hops, counterparty_iban, event_timestamp FROM transfers SEMI JOIN reported USING (transaction_id)
  UNION
  SELECT b.transaction_id, a.hops + 1, b.counterparty_iban, b.event_timestamp
  FROM steps a JOIN transfers b ON b.iban = a.counterparty_iban AND b.amount_gbp >= 5000
    AND b.event_timestamp > a.event_timestamp AND b.event_timestamp <= a.event_timestamp + INTERVAL 24 HOUR
),
trail AS (SELECT transaction_id, min(hops)::INT AS hops FROM steps GROUP BY 1)
SELECT transaction_id, hops, sha256(iban || 'test-salt') AS payer_iban_hash,
       sha256(counterparty_iban || 'test-salt') AS receiver_iban_hash, event_timestamp, amount_gbp
FROM trail JOIN transfers USING (transaction_id)
"""
