"""Changes of the message format: which JSON types each publisher sends for each field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.decode import body_text, decode_envelopes, only_object
from payrisk.schema import TRANSACTION_COLUMNS

ALL_VALUES = T.MapType(T.StringType(), T.VariantType())


def _json_type(value: Column) -> Column:
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def _last_of_each_key(entries: Column) -> Column:
    """Entries of an object without those whose key comes again later."""
    keys = F.transform(entries, lambda e: e["key"])
    again = F.filter(entries, lambda e, n: ~F.array_contains(F.slice(keys, n + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), again).otherwise(entries)


def message_schema_drift(envelopes: DataFrame) -> DataFrame:
    """Per publisher, field and JSON type: messages, values that decoding loses, first and last arrival.

    Only bodies that are JSON objects count. A field of the payment record that an object lacks has the type
    `missing`. A value is lost if it isn't null and yet the decoded record has none, as for a quoted amount or a
    field that the record doesn't know. Every map task adds up its messages before anything is shuffled.
    """
    decoded = decode_envelopes(envelopes, keep=["publisher", "enqueued_time", "body"])
    entries = F.map_entries(only_object(body_text(), ALL_VALUES))
    # As an element of a list the parsed object is made once for each message, not once for each use.
    objects = decoded.select("*", F.inline(F.array(F.struct(entries.alias("entries"))))).filter("entries IS NOT NULL")
    reached = F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in TRANSACTION_COLUMNS])

    def sent(entry: Column) -> Column:
        kind = _json_type(entry["value"])
        lost = (kind != "null") & ~F.coalesce(F.array_contains(F.array_compact(reached), entry["key"]), F.lit(False))
        return F.struct(entry["key"].alias("field_name"), kind.alias("json_type"), lost.cast("int").alias("lost"))

    absent = F.array_except(F.array(*map(F.lit, TRANSACTION_COLUMNS)), F.transform("entries", lambda e: e["key"]))
    missing = F.transform(absent, lambda c: F.struct(c.alias("field_name"), F.lit("missing").alias("json_type"), F.lit(0).alias("lost")))
    fields = objects.select("publisher", "enqueued_time", F.inline(F.concat(F.transform(_last_of_each_key(F.col("entries")), sent), missing)))
    return fields.groupBy("publisher", "field_name", "json_type").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.sum("lost").alias("lost_count"),
        F.min("enqueued_time").alias("first_seen_at"),
        F.max("enqueued_time").alias("last_seen_at"),
    )
