"""Decoding of envelope bodies, value by value."""

import datetime as dt
import json
import math

import pytest

from payrisk.functions.decode import body_is_object, decode_envelopes

UTC = dt.timezone.utc
# Made-up payment for the tests.
PAYMENT = {"transaction_id": "T1", "account_id": "A1", "amount_gbp": 12.5, "transaction_type": "CARD",
           "event_timestamp": "2024-01-15T10:00:00Z", "device_id": "D1"}
WHOLE = json.dumps(PAYMENT)

# Deliberately broken bodies, made up for the tests.
BROKEN = ["", " ", "null", "5", '"text"', "[]", f"[{WHOLE}]", WHOLE + " x", WHOLE + WHOLE, WHOLE + "," + WHOLE, WHOLE + "}",
          WHOLE + "]", WHOLE + ",", WHOLE[:-1], WHOLE.replace('"', "'"), WHOLE.replace("12.5", "NaN"), WHOLE.replace("12.5", "Infinity")]


def decode(spark, bodies):
    rows = [(n, None if b is None else b.encode()) for n, b in enumerate(bodies)]
    out = decode_envelopes(spark.createDataFrame(rows, "n int, body binary"), keep=["n"])
    micros = out.selectExpr("*", "unix_micros(event_timestamp) AS micros")
    return [r.asDict() for r in sorted(micros.collect(), key=lambda r: r["n"])]


def test_a_body_that_is_not_one_object_gives_nulls(spark):
    for body, row in zip([*BROKEN, None], decode(spark, [*BROKEN, None]), strict=True):
        assert all(v is None for k, v in row.items() if k != "n"), body


def test_only_whole_objects_count_as_json(spark):
    bodies = [*BROKEN, WHOLE, "{}", " {} "]
    df = spark.createDataFrame([(n, b.encode()) for n, b in enumerate(bodies)], "n int, body binary")
    good = {r["n"] for r in df.filter(body_is_object()).collect()}
    assert good == {len(BROKEN), len(BROKEN) + 1, len(BROKEN) + 2}


def micros(*args):
    return int(dt.datetime(*args, tzinfo=UTC).timestamp()) * 10**6


@pytest.mark.parametrize(
    ("value", "want"),
    [
        ("2024-01-15T10:30:00Z", micros(2024, 1, 15, 10, 30)),
        ("2024-01-15T10:30:00.25+01:00", micros(2024, 1, 15, 9, 30) + 250_000),
        ("2024-01-15T10:30:00.1234567Z", micros(2024, 1, 15, 10, 30) + 123_456),
        ("2024-01-15 10:30:00", micros(2024, 1, 15, 10, 30)),
        ("2024-01-15T10:30:00+0100", micros(2024, 1, 15, 9, 30)),
        ("2024-01-15T10:30:00-05", micros(2024, 1, 15, 15, 30)),
        ("2024-01-15T10:30Z", micros(2024, 1, 15, 10, 30)),
        ("2024-01-15T10:30+05:30", micros(2024, 1, 15, 5, 0)),
        ("2024-01-1510:30:00", None),
        ("2024-01-15 T10:30:00Z", None),
        ("2024-01-15T10:30:00", None),
        ("2024-02-30T10:30:00Z", None),
        (1705312800, 1705312800 * 10**6),
        (1705312800.5, 1705312800_500_000),
        ("1705312800.5", None),
        ("2024", None),
        ("10:30", None),
        ("soon", None),
        (True, None),
    ],
)
def test_event_times(spark, value, want):
    row = decode(spark, [json.dumps(PAYMENT | {"event_timestamp": value})])[0]
    assert row["micros"] == want
    assert row["transaction_id"] == "T1"


def test_values_of_the_wrong_type_null_only_their_field(spark):
    values = [True, False, {"a": 1}, [1], None]
    for value, row in zip(values, decode(spark, [json.dumps(PAYMENT | {"device_id": value}) for value in values]), strict=True):
        assert row["device_id"] is None, value
        assert row["transaction_id"] == "T1" and row["amount_gbp"] == 12.5 and row["micros"] is not None
    row = decode(spark, [json.dumps(PAYMENT | {"device_id": 7, "account_id": "true"})])[0]
    assert (row["device_id"], row["account_id"]) == ("7", "true")


def test_numbers_in_text_fields_stay_as_sent(spark):
    sent = ["1.50", "-0.10", "1e2", "12345678901234567890.10", "7", '"1.50"', '"2.0 x"']
    bodies = [WHOLE.replace('"D1"', value) for value in sent]
    assert [r["device_id"] for r in decode(spark, bodies)] == [value.strip('"') for value in sent]


def test_amounts(spark):
    values = ["NaN", "12.50", "Infinity", "1,234.00", True, 3]
    got = [r["amount_gbp"] for r in decode(spark, [json.dumps(PAYMENT | {"amount_gbp": v}) for v in values])]
    assert math.isnan(got[0])
    assert got[1:] == [None, None, None, None, 3.0]
