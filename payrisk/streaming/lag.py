"""How far a running ingest query is behind the broker, taken from the query itself.

The silver query adds up its arrival delays while it writes each batch, so the lag is known as soon as a batch
is stored, without another read of the table.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions.time import seconds_between
from payrisk.operators.monitoring import LAG_ALERT_SECONDS, LAG_TARGET_SECONDS

METRIC = "arrival_lag"


class BatchLag(NamedTuple):
    """Rows of one batch, their mean and longest delay from arrival until they were stored, and what that means."""

    batch_id: int
    row_count: int
    avg_lag_seconds: float
    max_lag_seconds: float
    within_target: bool
    lag_alert: bool


def observe_lag(processed: DataFrame) -> DataFrame:
    """Let the query that writes these rows measure their delay (`enqueued_time` to `processed_at`)."""
    delay = seconds_between("processed_at", "enqueued_time")
    return processed.observe(METRIC, F.count(F.lit(1)).alias("row_count"), F.avg(delay).alias("avg"), F.max(delay).alias("max"))


def live_lag(
    query: StreamingQuery, target_seconds: int = LAG_TARGET_SECONDS, alert_seconds: int = LAG_ALERT_SECONDS
) -> list[BatchLag]:
    """Delays of the latest batches of a running or stopped query, oldest first; batches without rows are left out.

    `processed_at` is the time at which a batch began, so the time that the batch took is added. Spark keeps the
    progress of the last 100 batches.
    """
    found = []
    for progress in map(_as_dict, query.recentProgress):
        measured = progress.get("observedMetrics", {}).get(METRIC)
        if measured and measured["row_count"]:
            took = progress["durationMs"].get("triggerExecution", 0) / 1000
            longest = measured["max"] + took
            found.append(
                BatchLag(
                    progress["batchId"], measured["row_count"], measured["avg"] + took, longest,
                    longest <= target_seconds, longest > alert_seconds,
                )
            )
    return found


def _as_dict(progress) -> dict:
    return json.loads(progress.json)
