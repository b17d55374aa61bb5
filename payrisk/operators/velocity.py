"""Trailing-interval payment velocity per account.

A range window partitioned by account alone would send a hot account (a third
of all rows, say) to one task. Instead each row is placed in a time slice of its
account and also copied, as context only, into the next slice when it lies
within `interval` of that slice's start. Windows then run per (account, slice):
every row sees all its trailing rows, and hot accounts spread over many tasks.

Within a slice a payment is entered twice: added at its own time, and taken away
just after `interval` has passed. Running totals over these entries give each row
its trailing count and amount, so time grows with the rows of a slice and not with
the rows of each interval.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.time import interval_micros
from payrisk.operators.running import present_amount

# Slice width in multiples of the interval: each slice copies in the last
# interval of the one before, so 1/SLICE_INTERVALS of rows are read twice, and
# a hot account is spread over (its time span) / (SLICE_INTERVALS x interval) tasks.
SLICE_INTERVALS = 6


def account_velocity(
    rows: DataFrame,
    interval: str | _dt.timedelta = "1 hour",
    slice_micros: int | None = None,
    account: str = "account_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per row: count and amount of its account's rows in [t - interval, t], itself and ties included.

    `slice_micros` sets the time-slice width (at least the interval; default
    six intervals). Amounts are summed exactly (see `present_amount`).
    Columns named in `keep` are returned too.
    """
    iv = interval_micros(interval)
    width = max(slice_micros or SLICE_INTERVALS * iv, iv)
    t = F.unix_micros("event_timestamp")
    base = rows.select(
        "transaction_id", account, "event_timestamp", "amount_gbp", *keep, t.alias("_t"),
        F.floor(t / F.lit(width)).alias("_slice"),
    )
    # Rows within `interval` of the next slice's start are also copied there as context.
    near_end = F.col("_t") >= (F.col("_slice") + 1) * F.lit(width) - F.lit(iv)
    slices = F.when(near_end, F.array(F.col("_slice"), F.col("_slice") + 1)).otherwise(F.array(F.col("_slice")))
    placed = base.select("*", F.posexplode(slices).alias("_copy", "_in_slice")).drop("_slice")
    placed = placed.withColumnRenamed("_in_slice", "_slice").withColumn("_own", F.col("_copy") == 0)
    added = F.struct(F.col("_t").alias("at"), F.lit(1).alias("sign"))
    removed = F.struct((F.col("_t") + F.lit(iv + 1)).alias("at"), F.lit(-1).alias("sign"))
    entries = placed.select("*", F.explode(F.array(added, removed)).alias("_entry")).select("*", "_entry.at", "_entry.sign")

    running = Window.partitionBy(account, "_slice").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    counted = entries.withColumns(
        {
            "velocity_count": F.sum("sign").over(running),
            "velocity_amount_gbp": present_amount(F.col("amount_gbp"), F.col("sign"), running),
        }
    )
    return counted.filter("_own AND sign > 0").select(
        "transaction_id", account, "event_timestamp", "velocity_count", "velocity_amount_gbp", *keep
    )
