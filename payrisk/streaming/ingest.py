"""Continuous ingest of broker envelopes into bronze, silver and dead-letter tables.

The broker is read once, by the bronze query, which appends every envelope
unchanged (partitioned by ingest date). Silver and dead letter are separate
queries that stream from bronze's committed files, so a replay or a backfill
never goes back to the broker, and each sink restarts from its own checkpoint.
File sinks record committed files in `_spark_metadata`, which makes every sink
exactly-once across restarts.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from payrisk.functions import rules as rules_fn
from payrisk.functions.decode import decode_envelopes
from payrisk.functions.hashing import hash_pii
from payrisk.functions.repair import repaired_body
from payrisk.functions.time import utc_date
from payrisk.operators import quality
from payrisk.sources.envelopes import landed_schema, read_envelope_files
from payrisk.sources.gold import path_exists
from payrisk.sources.tables import session_conf
from payrisk.streaming.lag import observe_lag
from payrisk.schema import (
    DECODED_COLUMNS,
    DEAD_LETTER_COLUMNS,
    ENVELOPE_META,
    ENVELOPE_SCHEMA,
    REVIEW_PENDING,
    REVIEW_RECOVERED,
    SILVER_COLUMNS,
    TRANSACTION_SCHEMA,
)

DEFAULT_SALT = "test-salt"
BRONZE_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("ingest_date", T.DateType(), True)])


@dataclasses.dataclass(frozen=True)
class IngestLayout:
    """Table and checkpoint folders of one ingest deployment."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def query_name(self, sink: str) -> str:
        """Streaming query name: the sink and the deployment folder (unique per session)."""
        return f"{sink}@{self.root}"

    @property
    def bronze(self) -> str:
        return self.table("bronze")

    @property
    def silver(self) -> str:
        return self.table("silver")

    @property
    def recovered(self) -> str:
        """Silver rows from repaired dead letters; a streaming sink's own folder can't take rows of another job."""
        return self.table("silver_recovered")

    @property
    def dead_letter(self) -> str:
        return self.table("dead_letter")


def _trigger(writer, trigger: str | dict):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if isinstance(trigger, dict):
        return writer.trigger(**trigger)
    return writer.trigger(processingTime=trigger)


def bronze_rows(envelopes: DataFrame) -> DataFrame:
    """Envelopes unchanged with all their columns, plus the UTC date of arrival to partition by.

    A broker's own `ingest_date` is kept as `broker_ingest_date`.
    """
    return envelopes.withColumnRenamed("ingest_date", "broker_ingest_date").withColumn("ingest_date", utc_date("enqueued_time"))


def silver_rows(envelopes: DataFrame, salt: str = DEFAULT_SALT, rules=rules_fn.DEFAULT_RULES) -> DataFrame:
    """Decoded valid envelopes, pseudonymised then scored, stamped with processing time."""
    valid = quality.valid_rows(decode_envelopes(envelopes))
    scored = rules_fn.score_transactions(hash_pii(valid, salt), rules)
    return scored.select(*SILVER_COLUMNS, F.current_timestamp().alias("processed_at"))


def dead_letter_rows(envelopes: DataFrame, classified: bool = True, captured_at: Column | None = None) -> DataFrame:
    """Decoded envelopes missing a mandatory field (broken JSON misses all), for review."""
    rejected = quality.rejected_rows(decode_envelopes(envelopes), captured_at)
    if not classified:
        return rejected.select(*DECODED_COLUMNS, "failure_reason", "captured_at")
    return quality.classify_failure(rejected, captured_at).select(*DEAD_LETTER_COLUMNS)


def _append(df: DataFrame, path: str, checkpoint: str, partition_by: list[str], trigger, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # A query takes its settings from the session when it starts.
    with session_conf(df.sparkSession):
        return _trigger(writer, trigger).start()


def start_bronze(envelopes: DataFrame, layout: IngestLayout, trigger="availableNow") -> StreamingQuery:
    return _append(bronze_rows(envelopes), layout.bronze, layout.checkpoint("bronze"), ["ingest_date"], trigger,
                   layout.query_name("bronze"))


def read_bronze_stream(spark: SparkSession, layout: IngestLayout, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(layout.bronze)


def start_silver(source: DataFrame, layout: IngestLayout, salt: str = DEFAULT_SALT, rules=rules_fn.DEFAULT_RULES,
                 trigger="availableNow") -> StreamingQuery:
    return _append(observe_lag(silver_rows(source, salt, rules)), layout.silver, layout.checkpoint("silver"),
                   ["transaction_type"], trigger, layout.query_name("silver"))


def start_dead_letter(source: DataFrame, layout: IngestLayout, classified: bool = True,
                      trigger="availableNow") -> StreamingQuery:
    partition = ["failure_category"] if classified else []
    name = "dead_letter" if classified else "dead_letter_plain"
    return _append(dead_letter_rows(source, classified), layout.table(name), layout.checkpoint(name), partition,
                   trigger, layout.query_name(name))


def run_ingest(
    spark: SparkSession,
    envelopes: DataFrame,
    layout: IngestLayout,
    salt: str = DEFAULT_SALT,
    rules=rules_fn.DEFAULT_RULES,
    trigger="availableNow",
    plain_dead_letter: bool = False,
) -> list[StreamingQuery]:
    """Start bronze from the broker stream, then silver and dead letter from bronze.

    With the `availableNow` trigger the call returns once everything available
    has been committed to all sinks; with a processing-time trigger it returns
    the running queries.
    """
    bronze = start_bronze(envelopes, layout, trigger)
    if trigger == "availableNow":
        bronze.awaitTermination()
    downstream = [
        start_silver(read_bronze_stream(spark, layout), layout, salt, rules, trigger),
        start_dead_letter(read_bronze_stream(spark, layout), layout, True, trigger),
    ]
    if plain_dead_letter:
        downstream.append(start_dead_letter(read_bronze_stream(spark, layout), layout, False, trigger))
    queries = [bronze, *downstream]
    if trigger == "availableNow":
        for q in downstream:
            q.awaitTermination()
    return queries


SILVER_SCHEMA = T.StructType(
    [
        T.StructField(c, t)
        for c, t in [
            ("transaction_id", T.StringType()), ("amount_gbp", T.DoubleType()), ("currency", T.StringType()),
            ("merchant_category", T.StringType()), ("country_code", T.StringType()),
            ("event_timestamp", T.TimestampType()), ("device_id", T.StringType()), ("ip_country", T.StringType()),
            ("is_international", T.BooleanType()), ("enqueued_time", T.TimestampType()),
            ("stream_offset", T.StringType()), ("sequence_number", T.LongType()),
            ("account_id_hash", T.StringType()), ("iban_hash", T.StringType()),
            ("counterparty_iban_hash", T.StringType()), ("risk_high_value", T.DoubleType()),
            ("risk_international", T.DoubleType()), ("risk_merchant_category", T.DoubleType()),
            ("risk_geo_mismatch", T.DoubleType()), ("risk_round_amount", T.DoubleType()),
            ("risk_score", T.DoubleType()), ("risk_label", T.StringType()), ("processed_at", T.TimestampType()),
            ("transaction_type", T.StringType()),
        ]
    ]
)


def read_silver_stream(spark: SparkSession, layout: IngestLayout, max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver's committed files as a stream, for downstream streaming aggregates (no second decode)."""
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _with_empty_type(reader.parquet(layout.silver))


def _with_empty_type(silver: DataFrame) -> DataFrame:
    """A partition folder can't tell '' from NULL; valid rows never have a NULL type."""
    return silver.withColumn("transaction_type", F.coalesce("transaction_type", F.lit("")))


def read_silver_table(spark: SparkSession, path: str) -> DataFrame:
    """A silver table that is partitioned by payment type."""
    return _with_empty_type(spark.read.schema(SILVER_SCHEMA).parquet(path))


def read_silver(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Silver as committed by the sink and recovered from dead letters, partition values read as plain text."""
    silver = read_silver_table(spark, layout.silver)
    if path_exists(spark, layout.recovered):
        silver = silver.unionByName(read_recovered(spark, layout).drop("recovery_run"))
    return silver


def read_recovered(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Silver rows from repaired dead letters, with the run that recovered each."""
    schema = T.StructType([*SILVER_SCHEMA.fields, T.StructField("recovery_run", T.StringType())])
    return _with_empty_type(spark.read.schema(schema).parquet(layout.recovered))


def read_bronze(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(layout.bronze)


def capture_new_columns(
    spark: SparkSession, landing: str, layout: IngestLayout, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append what has landed since the last run to bronze, with all columns that any delivery has; return bronze.

    A running stream has a fixed schema, so each run takes the schema anew and goes on from the checkpoint of
    the one before. Land a delivery before the run that is to capture it.
    """
    stream = read_envelope_files(
        spark, landing, max_files_per_trigger=max_files_per_trigger, schema=landed_schema(spark, landing)
    )
    start_bronze(stream, layout).awaitTermination()
    return read_bronze_all_columns(spark, layout)


def read_bronze_all_columns(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Bronze with every column that the broker ever sent; rows from before a column was added have NULL there."""
    bronze = spark.read.option("mergeSchema", "true").parquet(layout.bronze)
    added = [f"`{c}`" for c in bronze.columns if c not in BRONZE_SCHEMA.names]
    return bronze.select(*BRONZE_SCHEMA.names, *added)


DECODED_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("stream_offset", T.StringType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("failure_reason", T.StringType()),
    ]
)


def read_dead_letter(spark: SparkSession, layout: IngestLayout, classified: bool = True) -> DataFrame:
    """Dead-letter rows as committed; the category comes back from the partition folders."""
    if classified:
        extra = [("review_status", T.StringType()), ("captured_at", T.TimestampType()),
                 ("failure_category", T.StringType())]
        name = "dead_letter"
    else:
        extra = [("captured_at", T.TimestampType())]
        name = "dead_letter_plain"
    schema = T.StructType(DECODED_SCHEMA.fields + [T.StructField(n, t) for n, t in extra])
    rows = spark.read.schema(schema).parquet(layout.table(name))
    if not classified or not path_exists(spark, layout.recovered):
        return rows
    done = read_recovered(spark, layout).select(*ENVELOPE_META, F.lit(True).alias("_done")).distinct()
    status = F.when(F.col("_done"), F.lit(REVIEW_RECOVERED)).otherwise(F.col("review_status"))
    return rows.join(done, ENVELOPE_META, "left").withColumn("review_status", status).select(*schema.names)


def repair_dead_letters(
    spark: SparkSession, layout: IngestLayout, salt: str = DEFAULT_SALT, rules=rules_fn.DEFAULT_RULES
) -> DataFrame:
    """Bring pending dead letters into silver that only had a quoted value or a miscased field name; return those rows.

    Bodies come from bronze. The recovered rows are written in one append, and a dead letter counts as recovered
    once its envelope is among them, so neither a second run nor one after a failure recovers anything twice.
    """
    pending = read_dead_letter(spark, layout).filter(F.col("review_status") == F.lit(REVIEW_PENDING))
    rejected = decode_envelopes(read_bronze(spark, layout), keep=[*ENVELOPE_META, "body"]).filter(~quality.is_valid())
    rejected = rejected.select(*ENVELOPE_META, "body").join(pending.select(*ENVELOPE_META).distinct(), ENVELOPE_META, "left_semi")
    recovered = silver_rows(rejected.withColumn("body", repaired_body()), salt, rules)
    run = uuid.uuid4().hex
    with session_conf(spark):
        rows = recovered.withColumn("recovery_run", F.lit(run))
        rows.write.mode("append").partitionBy("recovery_run", "transaction_type").parquet(layout.recovered)
    return read_recovered(spark, layout).filter(F.col("recovery_run") == F.lit(run)).drop("recovery_run")
