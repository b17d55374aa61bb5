"""Monitors, SAR backlog and SLA, roll-ups and rule-set resolution on small rows."""

import datetime as dt

import pytest

from payrisk.functions.rules import score_transactions
from payrisk.operators import kpis, monitoring, sar
from payrisk.operators.rulesets import effective_rule_set

from .conftest import T0, txn

DECISION_SCHEMA = ("decision_id bigint, transaction_id string, sar_status string, decided_at timestamp, "
                   "analyst_ref string, note string")


def test_fraud_spike_counts_more_than_threshold_per_window(make_feed):
    # 51 high-value payments inside 10:00-10:05 and 50 inside 10:05-10:10.
    rows = [txn(f"A{i}", 6000.0, ts=T0 + dt.timedelta(seconds=5 * i)) for i in range(51)]
    rows += [txn(f"B{i}", 6000.0, ts=T0 + dt.timedelta(minutes=5, seconds=5 * i)) for i in range(50)]
    out = monitoring.fraud_spike(make_feed(rows)).collect()
    assert len(out) == 1
    assert out[0]["high_value_count"] == 51 and out[0]["window_end"] - out[0]["window_start"] == dt.timedelta(minutes=5)
    sliding = monitoring.fraud_spike(make_feed(rows), slide="1 minute").collect()
    assert sliding and all(r["high_value_count"] > 50 for r in sliding)


def test_dead_letter_spike_uses_arrival_time(make_feed):
    # Eleven rejects without an event time, all arriving within one minute.
    rejects = make_feed([txn(None, 1.0, ts=None, seq=i) for i in range(11)])
    out = monitoring.dead_letter_spike(rejects).collect()
    assert [r["reject_count"] for r in out] == [11]
    assert monitoring.dead_letter_spike(rejects, threshold=11).count() == 0


def test_backlog_and_sla(spark, make_feed):
    rows = [
        txn("S1", 25000.0, ttype="CHAPS", category="WIRE_TRANSFER", country="KP", ip="KP", intl=True, minute=0),
        txn("S2", 25000.0, ttype="CHAPS", category="WIRE_TRANSFER", country="KP", ip="KP", intl=True, minute=50),
        txn("S3", 25000.0, ttype="CHAPS", category="WIRE_TRANSFER", country="KP", ip="KP", intl=True, minute=90),
    ]
    entries = score_transactions(make_feed(rows))
    decisions = spark.createDataFrame([
        (1, "S1", "SUBMITTED", T0 + dt.timedelta(minutes=30), "ANL-1", None),
        (2, "S2", "submitted ", T0 + dt.timedelta(minutes=200), "ANL-1", None),
    ], DECISION_SCHEMA)
    as_of = T0 + dt.timedelta(minutes=120)
    b = sar.sar_backlog(entries, decisions, as_of, threshold=1).first()
    # S1 decided before as_of; S2 and S3 pending; S2 older than 60 minutes.
    assert (b["pending_count"], b["overdue_count"], b["backlog_alert"]) == (2, 1, True)
    queue = sar.build_sar_queue(entries.withColumns({"iban_hash": entries.iban, "counterparty_iban_hash": entries.iban}))
    breaches = {r["transaction_id"]: r for r in sar.sar_sla_breaches(queue, decisions).collect()}
    assert set(breaches) == {"S2", "S3"}
    assert breaches["S2"]["breach_kind"] == "LATE" and breaches["S2"]["delay_minutes"] == 150
    assert breaches["S3"]["breach_kind"] == "NOT_SUBMITTED" and breaches["S3"]["delay_minutes"] is None


def test_lateness_and_delay_monitor(make_feed):
    rows = [txn(f"L{i}", 1.0, minute=i, arrival_delay_s=d) for i, d in enumerate([1, 30, 200, 700, 4000, -5])]
    prof = {r["watermark_minutes"]: r for r in monitoring.lateness_profile(make_feed(rows), (2, 10, 60)).collect()}
    assert prof[2]["covered_pct"] == pytest.approx(100 * 3 / 6)
    assert prof[10]["covered_pct"] == pytest.approx(100 * 4 / 6)
    assert prof[60]["covered_pct"] == pytest.approx(100 * 5 / 6)
    mon = monitoring.arrival_delay_monitor(make_feed(rows)).collect()
    assert sum(r["late_over_watermark"] for r in mon) == 2 and sum(r["negative_delay"] for r in mon) == 1


def test_rollup_levels(make_feed):
    rows = [txn("R1", 10.0, ttype="CARD", minute=0), txn("R2", 20.0, ttype="FPS", minute=1),
            txn("R3", 30.0, ttype="FPS", minute=2, intl=True)]
    out = kpis.daily_kpi_rollup(score_transactions(make_feed(rows))).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r["level"], []).append(r)
    assert [len(by_level[k]) for k in (0, 1, 2, 3)] == [1, 1, 2, 3]
    assert by_level[0][0]["payment_count"] == 3 and by_level[0][0]["report_date"] is None
    assert by_level[2][0]["risk_label"] is None


def test_effective_rule_set_fills_defaults(spark):
    rows = [(1, "v1", T0, False, 100.0, 0.5, 0.3, (0.1, 0.1, 0.1, 0.1, 0.1), ["B", "A"], ["XX"], 10),
            (2, "v2", T0, True, None, 0.7, 0.45, (None, 0.3, None, 0.05, None), ["crypto", "CRYPTO"], None, 15)]
    schema = ("rule_set_id bigint, version string, effective_from timestamp, is_active boolean, "
              "high_value_threshold_gbp double, sar_score_threshold double, edd_score_threshold double, "
              "weights struct<high_value_weight:double, international_weight:double, "
              "high_risk_category_weight:double, velocity_weight:double, geo_mismatch_weight:double>, "
              "high_risk_merchant_categories array<string>, high_risk_countries array<string>, watermark_minutes int")
    r = effective_rule_set(spark.createDataFrame(rows, schema)).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["rule_set_id"], r["high_value_threshold_gbp"], r["high_value_weight"]) == (2, 5000.0, 0.35)
    assert (r["international_weight"], r["round_amount_weight"], r["geo_mismatch_weight"]) == (0.3, 0.05, 0.10)
    assert r["high_risk_category_weight"] == 0.20
    assert r["high_risk_merchant_categories"] == ["CRYPTO", "crypto"]
    assert r["high_risk_countries"] == sorted(["KP", "IR", "MM", "BY", "RU", "SY", "CU", "VE", "YE", "LY", "SO", "SD"])
