"""Payment patterns behind push-payment fraud: money passed on at once, split payments, and new payees.

All hold a busy account without sending all its rows to one task: passed-on money runs on slices of each
account's timeline, split payments are first added up within stretches of time, in every map task, and payers
of a new payee are counted within each hour and then over the hours.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.time import MICROS_PER_HOUR, interval_micros
from payrisk.operators.running import present_amount

# A payment below the threshold fits this decimal at whole pence.
PENCE = "decimal(38,2)"


def finite(amount: Column) -> Column:
    """True for numbers other than NaN and the infinities (Spark orders NaN above every number)."""
    return F.abs(amount) < F.lit(float("inf"))


def mule_passthrough(
    silver: DataFrame, threshold_gbp: float = 5000.0, interval: str | _dt.timedelta = "24 hours"
) -> DataFrame:
    """High-value payments whose receiver sends money on soon after, with what is sent on.

    A payment of at least `threshold_gbp` counts all payments its receiver makes later, by at most `interval`;
    one of these may count for several. `silver` needs the flags of `plans.common.raw_iban_flags`.

    Each onward payment at time s counts for incoming ones from s - interval on, and no longer at s. It is
    entered on the receiver's timeline at both times, and an incoming payment reads the running totals at its
    own. The timeline is cut into slices of one interval, so an entry belongs to two slices at most.
    """
    width = interval_micros(interval)
    amount, at = F.col("amount_gbp"), F.unix_micros("event_timestamp")
    is_incoming = (amount >= F.lit(float(threshold_gbp))) & F.col("_payee_iban_ok")
    is_sent = (amount > 0) & F.col("_payer_iban_ok")

    def place(account: str, when: Column, incoming: bool) -> Column:
        return F.struct(F.col(account).alias("receiver_iban_hash"), F.floor(when / width).alias("slice"), F.lit(incoming).alias("incoming"))

    nowhere = F.array().cast("array<struct<receiver_iban_hash:string,slice:bigint,incoming:boolean>>")
    received = F.when(is_incoming, F.array(place("counterparty_iban_hash", at, True))).otherwise(nowhere)
    slices = F.array_distinct(F.array(place("iban_hash", at - width, False), place("iban_hash", at - 1, False)))
    placed = silver.filter(finite(amount) & (is_incoming | is_sent)).select(
        "transaction_id", "event_timestamp", "amount_gbp", at.alias("time"),
        F.inline(F.concat(received, F.when(is_sent, slices).otherwise(nowhere))),
    )

    def entry(when: Column, sign: int) -> Column:
        return F.struct(when.alias("at"), F.lit(sign).alias("sign"))

    time = F.col("time")
    entries = F.when(F.col("incoming"), F.array(entry(time, 0))).otherwise(F.array(entry(time - width, 1), entry(time, -1)))
    # Each payment travels to its slices once and is entered there.
    timeline = placed.repartition("receiver_iban_hash", "slice").select("*", F.inline(entries))
    timeline = timeline.withColumn("onward", F.when(~F.col("incoming"), amount))

    account = Window.partitionBy("receiver_iban_hash", "slice")
    until_now = account.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    after_now = account.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    totals = timeline.withColumns(
        {
            "onward_count": F.sum("sign").over(until_now),
            "onward_amount_gbp": present_amount(F.col("onward"), F.col("sign"), until_now),
            "first_onward_at": F.timestamp_micros(F.min(F.when(F.col("sign") < 0, F.col("at"))).over(after_now)),
        }
    )
    return totals.filter("sign = 0 AND onward_count > 0").select(
        "transaction_id", "receiver_iban_hash", "event_timestamp", "amount_gbp", "onward_count", "onward_amount_gbp",
        (F.col("onward_amount_gbp") / F.col("amount_gbp")).alias("onward_share"), "first_onward_at",
    )


def linked_payments(
    silver: DataFrame, threshold_gbp: float = 5000.0, gap: str | _dt.timedelta = "24 hours"
) -> DataFrame:
    """Runs of payments below the threshold, between the same two parties, that reach it together.

    A run goes on while the next payment comes at most `gap` later. Payments of two parties within one
    stretch of `gap` always belong together, so they are added up there first, with partial sums in every map
    task. What is left, a row for each stretch, is joined into runs in the order of time. `silver` needs the
    flags of `plans.common.raw_iban_flags`. Totals are exact to the penny.
    """
    width = interval_micros(gap)
    amount, at = F.col("amount_gbp"), F.unix_micros("event_timestamp")
    parties = ["account_id_hash", "counterparty_iban_hash"]
    small = silver.filter((amount > 0) & (amount < F.lit(float(threshold_gbp))) & F.col("_payee_iban_ok"))
    stretches = small.groupBy(*parties, F.floor(at / width).alias("_stretch")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_count"),
        F.sum(amount.cast(PENCE)).alias("_total"),
    )
    in_order = Window.partitionBy(*parties).orderBy("_first")
    apart = F.col("_first") - F.lag("_last").over(in_order) > width
    run = F.sum(F.when(apart, 1).otherwise(0)).over(in_order)
    runs = stretches.withColumn("_run", run).groupBy(*parties, "_run").agg(
        F.timestamp_micros(F.min("_first")).alias("started_at"),
        F.timestamp_micros(F.max("_last")).alias("ended_at"),
        F.sum("_count").alias("payment_count"),
        F.sum("_total").cast("double").alias("total_amount_gbp"),
    )
    return runs.filter((F.col("payment_count") > 1) & (F.col("total_amount_gbp") >= F.lit(float(threshold_gbp)))).drop("_run")


def first_payee_payments(silver: DataFrame, threshold_gbp: float = 5000.0) -> DataFrame:
    """Payments of at least `threshold_gbp` to a payee that the account has never paid before.

    Earlier payments of any amount count; all payments at the earliest time are first ones. `other_payers` is the
    number of other accounts that had paid the payee by then. `silver` needs the flags of
    `plans.common.raw_iban_flags`.
    """
    parties = ["account_id_hash", "counterparty_iban_hash"]
    paid = silver.filter("_payee_iban_ok")
    firsts = paid.groupBy(*parties).agg(F.min("event_timestamp").alias("event_timestamp"))
    firsts = firsts.withColumn("_hour", F.floor(F.unix_micros("event_timestamp") / MICROS_PER_HOUR))
    # Payers before an account are those of earlier hours, and those before it within its own hour.
    payee = Window.partitionBy("counterparty_iban_hash").orderBy("_hour")
    hours = firsts.groupBy("counterparty_iban_hash", "_hour").agg(F.count(F.lit(1)).alias("_new"), F.min("event_timestamp").alias("_from"))
    hours = hours.select(
        "counterparty_iban_hash", "_hour", (F.sum("_new").over(payee) - F.col("_new")).alias("_before"),
        F.min("_from").over(payee).alias("payee_first_paid_at"),
    )
    within = F.rank().over(Window.partitionBy("counterparty_iban_hash", "_hour").orderBy("event_timestamp")) - 1
    counted = firsts.withColumn("_within", within).join(hours, ["counterparty_iban_hash", "_hour"])
    large = paid.filter(finite(F.col("amount_gbp")) & (F.col("amount_gbp") >= F.lit(float(threshold_gbp))))
    return large.select("transaction_id", *parties, "event_timestamp", "amount_gbp").join(counted, [*parties, "event_timestamp"]).select(
        "transaction_id", *parties, "event_timestamp", "amount_gbp",
        (F.col("_before") + F.col("_within")).alias("other_payers"), "payee_first_paid_at",
    )
