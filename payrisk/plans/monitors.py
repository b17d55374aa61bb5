"""Alerting and lateness monitors over the landed feed and the envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import monitoring, quality
from payrisk.plans import common
from payrisk.plans.cases import DEFAULT_AS_OF, sar_backlog


def _high_value(spark: SparkSession, base_dir: str, threshold_gbp: float = 5000.0) -> DataFrame:
    return quality.high_value_rows(common.valid_feed(spark, base_dir), threshold_gbp)


def fraud_spike(spark: SparkSession, base_dir: str, window: str = "5 minutes", threshold: int = 50) -> DataFrame:
    """Tumbling event-time windows with more than `threshold` high-value payments."""
    return monitoring.fraud_spike(_high_value(spark, base_dir), window, None, threshold)


def fraud_spike_sliding(
    spark: SparkSession, base_dir: str, window: str = "5 minutes", slide: str = "1 minute", threshold: int = 50
) -> DataFrame:
    """Sliding event-time windows with more than `threshold` high-value payments."""
    return monitoring.fraud_spike(_high_value(spark, base_dir), window, slide, threshold)


def rejected_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return common.decoded(spark, base_dir).filter(~quality.is_valid())


def dead_letter_spike(spark: SparkSession, base_dir: str, window: str = "1 minute", threshold: int = 10) -> DataFrame:
    """Arrival-time windows with more than `threshold` rejected envelopes."""
    return monitoring.dead_letter_spike(rejected_envelopes(spark, base_dir), window, threshold)


def arrival_delay_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour: delay between event time and arrival, and rows past the watermark."""
    return monitoring.arrival_delay_monitor(common.feed(spark, base_dir))


def lateness_profile(spark: SparkSession, base_dir: str, candidates=monitoring.LATENESS_CANDIDATES) -> DataFrame:
    """Share of rows each candidate watermark covers, with delay quantiles."""
    return monitoring.lateness_profile(common.feed(spark, base_dir), candidates)


def monitoring_alerts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fraud-spike, dead-letter-spike and SAR-backlog alerts in one table."""
    return monitoring.monitoring_alerts(
        fraud_spike(spark, base_dir),
        dead_letter_spike(spark, base_dir),
        sar_backlog(spark, base_dir, as_of),
    )


ARRIVAL_DELAY_MONITOR_SQL = """
SELECT to_timestamp(floor(epoch(enqueued_time) / 3600) * 3600) AS arrival_hour, count(*)::BIGINT AS row_count,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay > 600)::BIGINT AS late_over_watermark,
       count(*) FILTER (WHERE delay < 0)::BIGINT AS negative_delay
FROM (
  SELECT enqueued_time, (epoch_us(enqueued_time) - epoch_us(event_timestamp)) / 1e6 AS delay
  FROM transactions WHERE event_timestamp IS NOT NULL
) GROUP BY 1
"""

FRAUD_SPIKE_SQL = f"""
SELECT to_timestamp(b * 300) AS window_start, to_timestamp(b * 300 + 300) AS window_end,
       count(*)::BIGINT AS high_value_count, sum(amount_gbp) AS total_amount_gbp
FROM (
  SELECT floor(epoch_us(event_timestamp) / 300000000)::BIGINT AS b, amount_gbp
  FROM transactions WHERE {common.VALID_FILTER_SQL} AND amount_gbp >= 5000
) GROUP BY b HAVING count(*) > 50
"""

FRAUD_SPIKE_SLIDING_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 300) AS window_end,
       count(*)::BIGINT AS high_value_count, sum(amount_gbp) AS total_amount_gbp
FROM (
  SELECT (floor(epoch_us(event_timestamp) / 60000000)::BIGINT - k) * 60 AS s, amount_gbp
  FROM transactions, range(5) AS slides(k)
  WHERE {common.VALID_FILTER_SQL} AND amount_gbp >= 5000
) GROUP BY s HAVING count(*) > 50
"""
