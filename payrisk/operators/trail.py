"""The trail of reported money: every transfer that passes on money from a suspicious one.

The trail grows by one hop in each round. Whether an account received trail money within the interval before a
transfer needs only the first and last receipt of each stretch of time, so a round joins transfers to one row
for each account and stretch, however many payments a busy account has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.time import interval_micros
from payrisk.operators.patterns import finite
from payrisk.sources.tables import session_conf

TRAIL_COLUMNS = ["transaction_id", "payer_iban_hash", "receiver_iban_hash", "event_timestamp", "amount_gbp"]


def _receipts(trail: DataFrame, width: int) -> DataFrame:
    """For each account and stretch: its first receipt there, and its last one in the stretch before."""
    at = F.unix_micros("event_timestamp")
    here = F.struct(F.floor(at / width).alias("stretch"), at.alias("first"), F.lit(None).cast("bigint").alias("last"))
    after = F.struct((F.floor(at / width) + 1).alias("stretch"), F.lit(None).cast("bigint").alias("first"), at.alias("last"))
    placed = trail.select(F.col("receiver_iban_hash").alias("account"), F.inline(F.array(here, after)))
    return placed.groupBy("account", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def money_trail(
    silver: DataFrame,
    reported: DataFrame,
    output_dir: str,
    threshold_gbp: float = 5000.0,
    interval: str | _dt.timedelta = "24 hours",
) -> DataFrame:
    """Reported transfers and all that pass their money on, with the fewest `hops` from a reported one.

    A transfer passes another one on if its payer received that one, it comes later by at most `interval`, and
    it is of at least `threshold_gbp`. `reported` has the ids of reported payments (`transaction_id`), which
    count whatever their amount. Rounds go on until one finds nothing new; each is written to `output_dir`, a
    new folder. `silver` needs the flags of `plans.common.raw_iban_flags`.
    """
    spark, width = silver.sparkSession, interval_micros(interval)
    transfers = silver.filter(finite(F.col("amount_gbp")) & (F.col("amount_gbp") > 0) & F.col("_payee_iban_ok")).select(
        "transaction_id", F.col("iban_hash").alias("payer_iban_hash"), F.col("counterparty_iban_hash").alias("receiver_iban_hash"),
        "event_timestamp", "amount_gbp",
    )
    marked = transfers.join(reported.select("transaction_id", F.lit(True).alias("reported")).distinct(), "transaction_id", "left")
    able = (F.col("amount_gbp") >= F.lit(float(threshold_gbp))) & F.col("payer_iban_hash").isNotNull()
    with session_conf(spark):
        marked.filter(F.col("reported") | able).write.parquet(f"{output_dir}/transfers")
        stored = spark.read.parquet(f"{output_dir}/transfers")
        schema = stored.select(*TRAIL_COLUMNS).schema
        stored.filter("reported").select(*TRAIL_COLUMNS).write.parquet(f"{output_dir}/trail/hops=0")
        others, at, hops = stored.filter("reported IS NULL"), F.unix_micros("event_timestamp"), 0
        others = others.withColumns({"account": F.col("payer_iban_hash"), "stretch": F.floor(at / width)})
        while not (newest := spark.read.schema(schema).parquet(f"{output_dir}/trail/hops={hops}")).isEmpty():
            received = (F.col("first") < at) | (F.col("last") >= at - width)
            onward = others.join(_receipts(newest, width), ["account", "stretch"]).filter(received).select(*TRAIL_COLUMNS)
            if hops:
                known = spark.read.schema(schema).parquet(*[f"{output_dir}/trail/hops={n}" for n in range(1, hops + 1)])
                onward = onward.join(known, "transaction_id", "left_anti")
            hops += 1
            onward.write.parquet(f"{output_dir}/trail/hops={hops}")
    trail = spark.read.schema(T.StructType([*schema.fields, T.StructField("hops", T.IntegerType())])).parquet(f"{output_dir}/trail")
    return trail.select("transaction_id", "hops", *TRAIL_COLUMNS[1:])
