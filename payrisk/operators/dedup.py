"""De-duplication of redelivered and repeated transaction records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.time import utc_date

ARRIVAL_ORDER = ["enqueued_time", "sequence_number"]


def deduplicate(
    df: DataFrame,
    key: str = "transaction_id",
    order: Sequence[str] = ARRIVAL_ORDER,
    keep_null_keys: bool = True,
) -> DataFrame:
    """One row per non-NULL key: the earliest by `order`; NULL-key rows all pass through.

    Callers whose rows cannot have a NULL key (valid rows), or that drop such
    rows next, pass `keep_null_keys=False` so no second scan looks for them.

    A `row_number() = 1` filter over the key: one shuffle by key and one sort,
    and Spark applies the per-key limit within each partition before the
    shuffle. NULL keys are split off first so they never collapse into one group.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    keyed = df.filter(F.col(key).isNotNull())
    first = keyed.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    if not keep_null_keys:
        return first
    return first.unionByName(df.filter(F.col(key).isNull()))


def duplicate_delivery_report(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Per arrival date: rows, extra copies, exact repeats and distinct ids.

    A row is an extra copy unless it is the earliest arrival of its id (ties on
    `enqueued_time` broken by `sequence_number`, identical rows by position); an
    extra copy is an exact repeat when some other row is identical in every column.

    Built from aggregates so that even one id with a huge number of copies never
    lands in one task: identical rows collapse map-side into (row, copies), each
    id's earliest arrival is a partially aggregated minimum, and the join back
    to the distinct rows is split by adaptive skew handling.
    """
    cols = df.columns
    keyed = df.filter(F.col(key).isNotNull())
    distinct_rows = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    first = distinct_rows.groupBy(key).agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_first"))
    is_first = (F.col("enqueued_time") == F.col("_first.enqueued_time")) & (
        F.col("sequence_number") == F.col("_first.sequence_number")
    )
    per_row = distinct_rows.join(first, key).select(
        utc_date("enqueued_time").alias("arrival_date"),
        key,
        F.col("_copies"),
        F.when(is_first, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("_extra"),
        F.when(is_first, F.col("_copies") - 1)
        .when(F.col("_copies") >= 2, F.col("_copies"))
        .otherwise(F.lit(0))
        .alias("_repeats"),
    )
    return per_row.groupBy("arrival_date").agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.sum("_extra").cast("bigint").alias("extra_copies"),
        F.sum("_repeats").cast("bigint").alias("exact_repeats"),
        F.countDistinct(key).alias("distinct_ids"),
    )
