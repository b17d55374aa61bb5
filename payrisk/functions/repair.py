"""Repair of message bodies whose sender quoted a value or miscased a field name."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.decode import body_text, only_object
from payrisk.schema import TRANSACTION_COLUMNS

# Digits, plain or grouped in threes by commas, with an optional minus and optional decimals.
QUOTED_NUMBER = r"^-?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?$"


def _field(values: Column, name: str) -> Column:
    """The value under a key, or else under one that differs from it in the case of A-Z only."""
    lower = F.transform(F.map_keys(values), lambda k: F.translate(k, string.ascii_uppercase, string.ascii_lowercase))
    at = F.array_position(lower, name).cast("int")
    miscased = F.when(at > 0, F.get(F.map_values(values), at - 1))
    return F.when(F.map_contains_key(values, name), F.element_at(values, name)).otherwise(miscased)


def _unquoted(value: Column, name: str) -> Column:
    """A quoted amount as a number, and a quoted boolean as a boolean; all else as it is."""
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if name == "amount_gbp":
        digits = F.regexp_replace(F.regexp_replace(text, ",", ""), r"^(-?)0+(?=\d)", "$1")
        return F.when(text.rlike(QUOTED_NUMBER), F.try_parse_json(digits)).otherwise(value)
    if name == "is_international":
        return F.when(text.isin("true", "false"), F.try_parse_json(text)).otherwise(value)
    return value


def repaired_body(body: str = "body") -> Column:
    """The body as its sender should have written it: known fields under their exact names, amounts and booleans unquoted.

    NULL for a body that isn't one JSON object. Values stay in the body, so decoding treats them like any others.
    """

    def rewritten(values: Column) -> Column:
        fields = [_unquoted(_field(values, name), name).alias(name) for name in TRANSACTION_COLUMNS]
        return F.to_json(F.struct(*fields))

    values = only_object(body_text(body), T.MapType(T.StringType(), T.VariantType()))
    json = F.get(F.transform(F.array(values), lambda v: F.when(v.isNotNull(), rewritten(v))), F.lit(0))
    return F.encode(json, "UTF-8")
