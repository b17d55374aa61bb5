"""UTC time bucketing that does not depend on the session time zone.

Hours and dates are cut from epoch microseconds, so a job gives the same
buckets whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(c: Column | str, micros: int) -> Column:
    """Truncate a timestamp to a multiple of `micros` since the epoch."""
    u = F.unix_micros(_col(c))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def utc_hour(c: Column | str) -> Column:
    """The UTC hour a timestamp falls in."""
    return floor_time(c, MICROS_PER_HOUR)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """`later - earlier` in seconds as a double (negative when reversed)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def parse_instant(value: str | _dt.datetime) -> _dt.datetime:
    """Parse an ISO-8601 instant ('Z' or offset; naive means UTC) to an aware datetime."""
    if isinstance(value, _dt.datetime):
        d = value
    else:
        d = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if d.tzinfo is None:
        d = d.replace(tzinfo=_dt.timezone.utc)
    return d.astimezone(_dt.timezone.utc)


def instant_lit(value: str | _dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    d = parse_instant(value)
    micros = int((d - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def interval_micros(value: str | int | float | _dt.timedelta) -> int:
    """Length of '10 minutes' / '1 hour' / '90 seconds' / timedelta / seconds, in microseconds."""
    if isinstance(value, _dt.timedelta):
        return int(value / _dt.timedelta(microseconds=1))
    if isinstance(value, (int, float)):
        return int(value * MICROS_PER_SECOND)
    amount, unit = value.strip().split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 7 * 86400}[unit]
    return int(float(amount) * seconds * MICROS_PER_SECOND)
