"""The reporting views show what the stored tables hold, also after a second gold run."""

import datetime as dt
import json

from payrisk.plans import cases, gold, views
from payrisk.schema import ENVELOPE_SCHEMA

from .conftest import T0, txn

DECISIONS = "decision_id string, transaction_id string, sar_status string, decided_at timestamp, analyst_ref string"


def _envelope(number, **fields):
    # Made-up payments.
    body = {"transaction_id": f"T{number}", "account_id": "A", "amount_gbp": 10.0, "transaction_type": "CARD",
            "event_timestamp": "2024-01-30T10:00:00Z"} | fields
    return (number, T0, str(number), "A", None, json.dumps(body).encode())


def test_views_over_stored_tables(spark, tmp_path):
    risky = {"amount_gbp": 6000.0, "merchant_category": "CRYPTO", "is_international": True, "transaction_type": "WIRE"}
    envelopes = [_envelope(1), _envelope(2, **risky), _envelope(3, **risky), _envelope(4, account_id=None), _envelope(1)]
    spark.createDataFrame(envelopes, ENVELOPE_SCHEMA).write.parquet(str(tmp_path / "payment_messages.parquet"))
    decided = [("D1", "T3", "submitted", T0, "X")]
    spark.createDataFrame(decided, DECISIONS).write.parquet(str(tmp_path / "sar_decisions.parquet"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in views.gold_reporting_views(spark, str(tmp_path)).collect()}
    category = next(c for v, c in got if v == "vw_dead_letter")
    assert got == {
        ("vw_fraud_kpis", "Green"): (1, 10.0),
        ("vw_fraud_kpis", "Red"): (1, 12000.0),
        ("vw_sar_queue", "WIRE"): (1, 6000.0),
        ("vw_dead_letter", category): (1, None),
        ("vw_executive_summary", "2024-01-30"): (1, 12010.0),
    }
    assert spark.sql("SELECT transaction_id FROM vw_sar_queue").collect()[0][0] == "T2"


def test_queue_refresh_keeps_stored_trigger_times(spark, make_feed, tmp_path):
    base, stored = str(tmp_path / "tables"), str(tmp_path / "queue")
    risky = {"ttype": "WIRE", "category": "CRYPTO", "intl": True}
    make_feed([txn("OLD", 6000.0, **risky), txn("NEW", 6000.0, **risky)]).write.parquet(f"{base}/transactions.parquet")
    spark.createDataFrame([], DECISIONS).write.parquet(f"{base}/sar_decisions.parquet")
    first = cases.sar_queue_refresh(spark, base).filter("transaction_id = 'OLD'")
    first.selectExpr("* EXCEPT (sar_triggered_at, sar_status)", "timestamp_seconds(0) AS sar_triggered_at",
                     "'ESCALATED' AS sar_status").write.parquet(stored)
    again = cases.sar_queue_refresh(spark, base, queue_dir=stored).selectExpr(
        "transaction_id", "unix_seconds(sar_triggered_at) = 0", "sar_status")
    assert sorted(map(tuple, again.collect())) == [("NEW", False, "PENDING_NCA_REVIEW"), ("OLD", True, "ESCALATED")]


def test_incremental_refresh_takes_whole_hours(spark, make_feed, tmp_path):
    late = dt.timedelta(days=10).total_seconds()
    rows = [txn("A", 1.0, minute=1), txn("B", 2.0, minute=2, ttype="WIRE", arrival_delay_s=late), txn("C", 4.0, minute=90)]
    make_feed(rows).write.parquet(str(tmp_path / "transactions.parquet"))
    out = gold.kpi_incremental_refresh(spark, str(tmp_path), since="2024-01-20T00:00:00Z").collect()
    assert sorted((r["transaction_type"], r["total_amount_gbp"]) for r in out) == [("CARD", 1.0), ("WIRE", 2.0)]
