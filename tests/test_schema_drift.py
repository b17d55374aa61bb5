"""Types that publishers send for each field, on made-up message bodies."""

import datetime as dt
import json

from payrisk.operators.drift import message_schema_drift
from payrisk.schema import ENVELOPE_SCHEMA, TRANSACTION_COLUMNS

T0 = dt.datetime(2024, 1, 15, 10, 0, tzinfo=dt.timezone.utc)


def test_types_and_lost_values(spark):
    bodies = [
        ("p", {"amount_gbp": 5.5, "transaction_id": "T1", "is_international": True}),
        ("p", {"amount_gbp": "5.5", "transaction_id": 17, "is_international": None}),
        ("p", {"amount_gbp": 7, "Amount_GBP": 1, "extra": {"a": [1]}, "more": None, "currency": ["GBP"]}),
        (None, {}),
        ("p", [1]),
        ("p", '{"amount_gbp": 1} trailing'),
        ("q", '{"currency": null, "currency": "GBP"}'),
        ("q", ""),
    ]
    rows = [
        (n, T0 + dt.timedelta(minutes=n), str(n), None, who, (body if isinstance(body, str) else json.dumps(body)).encode())
        for n, (who, body) in enumerate(bodies)
    ]
    found = message_schema_drift(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()
    got = {tuple(r[:3]): (*r[3:5], *((t.astimezone(dt.timezone.utc) - T0).seconds // 60 for t in r[5:])) for r in found}
    assert len(got) == len(found)
    expected = {
        ("p", "amount_gbp", "number"): (2, 0, 0, 2),
        ("p", "amount_gbp", "string"): (1, 1, 1, 1),
        ("p", "Amount_GBP", "number"): (1, 1, 2, 2),
        ("p", "transaction_id", "string"): (1, 0, 0, 0),
        ("p", "transaction_id", "number"): (1, 0, 1, 1),
        ("p", "transaction_id", "missing"): (1, 0, 2, 2),
        ("p", "is_international", "boolean"): (1, 0, 0, 0),
        ("p", "is_international", "null"): (1, 0, 1, 1),
        ("p", "extra", "object"): (1, 1, 2, 2),
        ("p", "more", "null"): (1, 0, 2, 2),
        ("p", "currency", "array"): (1, 1, 2, 2),
        ("p", "currency", "missing"): (2, 0, 0, 1),
        ("q", "currency", "string"): (1, 0, 6, 6),
        (None, "currency", "missing"): (1, 0, 3, 3),
    }
    assert {k: got.get(k) for k in expected} == expected
    for publisher, objects in (("p", 3), ("q", 1), (None, 1)):
        for field in TRANSACTION_COLUMNS:
            assert sum(v[0] for k, v in got.items() if k[:2] == (publisher, field)) == objects
