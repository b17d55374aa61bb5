"""Pseudonymisation, validation, failure categories and decoding."""

import hashlib

from pyspark.sql import functions as F

from payrisk.functions.decode import decode_envelopes
from payrisk.functions.hashing import hash_pii, salted_sha256
from payrisk.operators import quality
from payrisk.schema import ENVELOPE_SCHEMA

from .conftest import T0, txn


def test_hash_value_then_salt(spark):
    got = spark.range(1).select(salted_sha256(F.lit("ab"), "c").alias("h")).first()["h"]
    assert got == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"


def test_hash_pii_replaces_columns_and_keeps_nulls(make_feed):
    # Made-up IBAN-like values.
    df = make_feed([txn("T1", 10.0, iban="GB00X", cp=None), txn("T2", 10.0, iban="", cp="GB00X")])
    out = hash_pii(df, "s")
    assert "account_id" not in out.columns and "iban" not in out.columns and "counterparty_iban" not in out.columns
    rows = {r["transaction_id"]: r for r in out.collect()}
    assert rows["T1"]["counterparty_iban_hash"] is None
    assert rows["T1"]["iban_hash"] == rows["T2"]["counterparty_iban_hash"] == hashlib.sha256(b"GB00Xs").hexdigest()
    assert rows["T2"]["iban_hash"] == hashlib.sha256(b"s").hexdigest()


def test_valid_and_rejected_partition_the_input(make_feed):
    rows = [
        txn("OK", 10.0, minute=0),
        txn(None, 10.0, minute=1),
        txn("NOAMT", None, minute=2),
        txn("NOACC", 10.0, account=None, minute=3),
        txn("NOTYPE", 10.0, ttype=None, minute=4),
        txn("NOTS", 10.0, ts=None, minute=5),
        txn(None, None, account=None, ts=None, minute=6),
        txn("EMPTY", float("nan"), ttype=" sepa ", minute=7),
    ]
    df = make_feed(rows)
    valid = quality.valid_rows(df)
    rejected = quality.classify_failure(quality.rejected_rows(df))
    assert valid.count() + rejected.count() == df.count()
    cats = {(r["transaction_id"], r["sequence_number"]): r["failure_category"] for r in rejected.collect()}
    assert cats[(None, 1)] == "MISSING_TRANSACTION_ID"
    assert cats[("NOAMT", 2)] == "MISSING_AMOUNT"
    assert cats[("NOACC", 3)] == "MISSING_ACCOUNT_ID"
    assert cats[("NOTYPE", 4)] == "MISSING_TXN_TYPE"
    assert cats[("NOTS", 5)] == "MISSING_TIMESTAMP"
    assert cats[(None, 6)] == "MISSING_TRANSACTION_ID"
    assert {r["review_status"] for r in rejected.collect()} == {"PENDING"}
    strict = {r["transaction_id"]: r["strict_reason"] for r in quality.strict_violations(valid).collect()}
    assert strict == {"EMPTY": "AMOUNT_NAN"}


def test_decode_edge_cases(spark):
    # Made-up broker bodies covering the decoder's odd inputs.
    bodies = [
        '{"transaction_id":"a","amount_gbp":"12.50","event_timestamp":"2024-01-15 10:00:00","is_international":"true"}',
        '{"transaction_id":7,"amount_gbp":"NaN","event_timestamp":1700000000}',
        '{"transaction_id":"b","amount_gbp":1.5,"event_timestamp":"2024-01-15T11:00:00+01:00","Amount_GBP":3}',
        "[]", "", "not json", '{"k":"a","d":', "{}",
    ]
    env = spark.createDataFrame(
        [(i, T0, str(i), None, None, b.encode()) for i, b in enumerate(bodies)], ENVELOPE_SCHEMA
    )
    rows = {r["sequence_number"]: r for r in decode_envelopes(env).collect()}
    assert len(rows) == len(bodies)
    assert rows[0]["amount_gbp"] is None and rows[0]["is_international"] is None
    assert rows[0]["event_timestamp"].replace(tzinfo=None).isoformat().startswith("2024-01-15")
    assert rows[1]["transaction_id"] == "7" and rows[1]["amount_gbp"] != rows[1]["amount_gbp"]
    assert rows[2]["amount_gbp"] == 1.5
    for i in range(3, 8):
        assert all(rows[i][c] is None for c in ("transaction_id", "amount_gbp", "event_timestamp"))
    states = {r["sequence_number"]: r["s"] for r in env.select("sequence_number", quality.body_state().alias("s")).collect()}
    assert [states[i] for i in range(3, 8)] == ["CORRUPT"] * 4 + ["INCOMPLETE"]
