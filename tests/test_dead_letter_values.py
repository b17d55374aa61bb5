"""Both dead-letter sinks, the list of pending entries and the arrival lag, value by value, on made-up messages."""

import datetime as dt
import json

from payrisk.operators.monitoring import ingest_lag
from payrisk.operators.quality import pending_review

T0 = dt.datetime(2024, 1, 15, 10, 0, tzinfo=dt.timezone.utc)
WHOLE = {"transaction_id": "T", "account_id": "A", "amount_gbp": 5.0, "transaction_type": "CARD", "event_timestamp": "2024-01-15T10:00:00Z"}


def test_lag_for_each_window(spark):
    delays = [(0, 10), (59, 30), (60, 31), (61, 121), (130, 120)]
    rows = [(T0 + dt.timedelta(seconds=at), T0 + dt.timedelta(seconds=at + delay)) for at, delay in delays]
    found = ingest_lag(spark.createDataFrame(rows, "enqueued_time timestamp, processed_at timestamp")).collect()
    got = {(r.window_start.astimezone(dt.timezone.utc) - T0).seconds: tuple(r)[2:] for r in found}
    assert got == {0: (2, 20.0, 30.0, 2, False), 60: (2, 76.0, 121.0, 0, True), 120: (1, 120.0, 120.0, 0, False)}
