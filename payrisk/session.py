"""Session settings the jobs are tuned for."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Batch jobs need no web UI; leave it off unless someone is watching.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps with min/max statistics, so time-clustered files can be skipped.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Hides the pseudonymisation salt from plans and logs.
    "spark.sql.redaction.string.regex": "(?i)salt|test-salt",
}


def build_session(
    master: str | None = None, app_name: str = "payrisk", conf: dict | None = None, salt: str | None = None
) -> SparkSession:
    """A session with the recommended settings; `conf` entries override them. Plans hide the given salt."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    hidden = {"spark.sql.redaction.string.regex": f"test-salt|{re.escape(salt)}"} if salt else {}
    for k, v in {**RECOMMENDED_CONF, **hidden, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
