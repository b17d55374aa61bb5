"""Decoding of broker envelope bodies against the fixed transaction schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.schema import ENVELOPE_META, TRANSACTION_COLUMNS, TRANSACTION_FIELDS, TRANSACTION_SCHEMA

JSON_OPTIONS = {"timeZone": "UTC", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ISO-8601 with a zone (seconds may be left out), and the plain form, which is read as UTC.
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)$"
PLAIN_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?$"

# How a JSON number with a fraction or an exponent looks once it has been read as text.
FRACTION = r"^-?\d+\.\d+(E-?\d+)?$"

TEXT_FIELDS = [name for name, kind in TRANSACTION_FIELDS if isinstance(kind, T.StringType)]

# Times stay as sent until it is clear whether they are text or numbers.
PARSED_SCHEMA = T.StructType(
    [T.StructField(n, T.VariantType() if isinstance(t, T.TimestampType) else t) for n, t in TRANSACTION_FIELDS]
)
VALUE_TYPES = T.StructType([T.StructField(name, T.VariantType()) for name in TRANSACTION_COLUMNS])


def body_text(col: str = "body") -> Column:
    return F.col(col).cast("string")


def _objects(text: Column, schema: T.StructType | T.MapType) -> Column:
    """The JSON objects that `text` consists of, as a list; text that isn't one JSON object never gives a list of one.

    The parser stops at the end of a value. As the elements of a list inside another
    object, text that has anything else before or after the object no longer parses.
    """
    whole = T.StructType([T.StructField("body", T.ArrayType(schema))])
    return F.from_json(F.concat(F.lit('{"body":['), text, F.lit('],"end":1}')), whole, JSON_OPTIONS)["body"]


def _only(objects: Column) -> Column:
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def only_object(text: Column, schema: T.StructType | T.MapType) -> Column:
    """The JSON object that `text` consists of; NULL if it is anything else."""
    return _only(_objects(text, schema))


def _time(value: Column) -> Column:
    """A time sent as text in one of the known forms, or as a number of epoch seconds."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    iso = F.when(F.substring(text, 17, 1) == ":", text).otherwise(F.concat(F.left(text, F.lit(16)), F.lit(":00"), F.substring(text, 17, 6)))
    known = F.when(text.rlike(ISO_TIME), iso).when(text.rlike(PLAIN_TIME), F.concat(text, F.lit("Z")))
    micros = F.round(F.try_variant_get(value, "$", "decimal(38,9)") * 1_000_000).cast("bigint")
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(kind == "STRING", known.try_cast("timestamp")).when(number, F.timestamp_micros(micros))


def _may_be_misread(parsed: Column) -> Column:
    """Whether a value may be one that the fixed schema alone reads wrongly.

    Those are a boolean, object or array under a text field, a number with a fraction there, which loses its
    closing zeros, and the text 'NaN' as an amount.
    """
    structured, fraction = F.lit(False), F.lit(False)
    for name in TEXT_FIELDS:
        value = parsed[name]
        structured = structured | value.startswith("{") | value.startswith("[") | value.isin("true", "false")
        fraction = fraction | value.rlike(FRACTION)
    # Structured values sort from "[" on and numbers below ":", which spares most rows the test of each field.
    high = F.greatest(*[parsed[name] for name in TEXT_FIELDS]) >= "["
    low = F.least(*[parsed[name] for name in TEXT_FIELDS]) < ":"
    return parsed.isNotNull() & (parsed["amount_gbp"].isNull() | (high & structured) | (low & fraction))


def _corrected(parsed: Column, text: Column) -> Column:
    """`parsed` with misread values read again from `text` by their JSON type."""
    values = only_object(text, VALUE_TYPES)

    def field(name: str) -> Column:
        value, plain = values[name], parsed[name]
        kind = F.schema_of_variant(value)
        if name in TEXT_FIELDS:
            number = F.regexp_extract(text, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
            as_sent = F.when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") & (number != ""), number).otherwise(plain)
            return F.when(~kind.rlike("^(BOOLEAN|OBJECT|ARRAY)"), as_sent)
        if name == "amount_gbp":
            is_nan = (kind == "STRING") & (F.try_variant_get(value, "$", "string") == "NaN")
            return F.when(is_nan, F.lit(float("nan"))).otherwise(plain)
        return plain

    return F.struct(*[field(name).alias(name) for name in TRANSACTION_COLUMNS])


def body_is_object(col: str = "body") -> Column:
    """True when the body is a well-formed JSON object (possibly empty)."""
    one_field = T.StructType(TRANSACTION_SCHEMA.fields[:1])
    return only_object(body_text(col), one_field).isNotNull()


def decode_envelopes(df: DataFrame, keep: Sequence[str] = ENVELOPE_META) -> DataFrame:
    """Flatten each envelope's body into the 13 transaction fields, one row per envelope.

    Keys match exactly (case-sensitive); unknown keys are ignored; a value of the
    wrong JSON type nulls only its own field. Text that is not exactly one JSON
    object gives all-NULL fields.

    The parse is wrapped in a generator (`inline` over a one-element array) so the
    optimiser cannot copy `from_json` into later filters: each body is parsed once,
    and a NULL or empty body still yields a row of NULLs. Only bodies with values
    that may be misread are parsed again.
    """
    keep = list(keep)

    def fields(row: Column) -> Column:
        parsed = _only(row["objects"])
        right = F.when(_may_be_misread(parsed), _corrected(parsed, row["text"])).otherwise(parsed)
        return F.struct(right.alias("_t"), _time(parsed["event_timestamp"]).alias("_time"), *[F.col(k) for k in keep])

    text = body_text()
    parsed = F.struct(_objects(text, PARSED_SCHEMA).alias("objects"), text.alias("text"))

    rows = df.select(F.inline(F.transform(F.array(parsed), fields)))
    columns = [F.col("_time" if c == "event_timestamp" else f"_t.{c}").alias(c) for c in TRANSACTION_COLUMNS]
    return rows.select(*columns, *keep)
