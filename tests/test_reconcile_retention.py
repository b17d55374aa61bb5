"""Backfill from bronze and the retention split, on a small table folder built by the test."""

import datetime as dt
import json

from payrisk.plans import intake
from payrisk.schema import ENVELOPE_SCHEMA

from .conftest import T0, txn


def _body(tid, amount=10.0):
    return json.dumps({"transaction_id": tid, "account_id": "ACC-1", "amount_gbp": amount,
                       "transaction_type": "CARD", "event_timestamp": "2024-01-15T10:00:00Z"}).encode()


def _folder(spark, make_feed, tmp_path, envelopes, feed_rows):
    base = tmp_path / "tables"
    spark.createDataFrame(envelopes, ENVELOPE_SCHEMA).write.parquet(str(base / "payment_messages.parquet"))
    make_feed(feed_rows).write.parquet(str(base / "transactions.parquet"))
    return str(base)


def test_reconcile_keeps_earliest_missing_valid_envelope(spark, make_feed, tmp_path):
    # Made-up envelopes: one id already in silver, one missing id delivered twice, one broken body.
    envelopes = [
        (1, T0, "1", "ACC-1", None, _body("IN-SILVER")),
        (2, T0 + dt.timedelta(minutes=5), "2", "ACC-1", None, _body("MISSING", 20.0)),
        (3, T0 + dt.timedelta(minutes=1), "3", "ACC-1", None, _body("MISSING", 30.0)),
        (4, T0, "4", "ACC-1", None, b'{"transaction_id": "BROKEN", "amount_gbp": '),
    ]
    base = _folder(spark, make_feed, tmp_path, envelopes, [txn("IN-SILVER", 10.0)])
    out = intake.bronze_reconcile(spark, base, output_dir=str(tmp_path / "backfill")).collect()
    assert [(r["transaction_id"], r["sequence_number"], r["amount_gbp"]) for r in out] == [("MISSING", 3, 30.0)]
    assert out[0]["account_id_hash"] is not None and out[0]["risk_label"] == "LOW"


def test_retention_marks_and_rewrites(spark, make_feed, tmp_path):
    days = [dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)]
    envelopes = [(i, d, str(i), None, None, b"{}") for i, d in enumerate(days)]
    base = _folder(spark, make_feed, tmp_path, envelopes, [txn("X", 1.0)])
    out_dir = str(tmp_path / "retained")
    marks = {r["sequence_number"]: r["retained"] for r in intake.bronze_retention(
        spark, base, as_of="2024-04-15T00:00:00Z", days=90, output_dir=out_dir).collect()}
    # 2024-04-15 minus 90 days is 2024-01-16.
    assert marks == {0: False, 1: True}
    assert [r["sequence_number"] for r in spark.read.parquet(f"{out_dir}/bronze").collect()] == [1]
    assert [str(r["ingest_date"]) for r in spark.read.parquet(f"{out_dir}/_expired").collect()] == ["2024-01-10"]
