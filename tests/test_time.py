"""UTC bucketing and instant/interval parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk.functions import time as t

UTC = dt.timezone.utc


def test_buckets_are_utc_on_both_sides_of_the_epoch(spark):
    stamps = [dt.datetime(2024, 1, 15, 23, 59, 59, 999999, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 30, tzinfo=UTC)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    rows = df.select(t.utc_hour("ts").alias("h"), t.utc_date("ts").alias("d"),
                     F.unix_micros(t.utc_hour("ts")).alias("hu")).collect()
    assert [str(r["d"]) for r in rows] == ["2024-01-15", "1969-12-31"]
    assert [r["hu"] % 3_600_000_000 for r in rows] == [0, 0]
    assert rows[1]["hu"] == -3_600_000_000


def test_instants_and_intervals(spark):
    assert t.parse_instant("2024-01-30T12:30:00Z") == dt.datetime(2024, 1, 30, 12, 30, tzinfo=UTC)
    assert t.parse_instant("2024-01-30T13:30:00+01:00") == dt.datetime(2024, 1, 30, 12, 30, tzinfo=UTC)
    assert t.parse_instant("2024-01-30 12:30:00") == dt.datetime(2024, 1, 30, 12, 30, tzinfo=UTC)
    micros = spark.range(1).select(F.unix_micros(t.instant_lit("1970-01-01T00:00:01Z")).alias("u")).first()["u"]
    assert micros == 1_000_000
    assert t.interval_micros("10 minutes") == 600_000_000
    assert t.interval_micros("1 hour") == t.interval_micros(dt.timedelta(hours=1)) == t.interval_micros(3600)
    with pytest.raises(KeyError):
        t.interval_micros("3 fortnights")
