"""KPIs, dashboard and summaries; upserts and the SAR queue."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from payrisk.functions.rules import score_transactions
from payrisk.operators import kpis, sar
from payrisk.operators.dedup import deduplicate, duplicate_delivery_report
from payrisk.operators.upsert import keyed_upsert, upsert_diff
from payrisk.schema import KPI_KEYS

from .conftest import T0, txn

SIX = [
    txn("TXN-LOW", 49.99, "CARD", "GROCERY", "GB", "GB", False, minute=0),
    txn("TXN-HV", 7500.0, "FPS", "RETAIL", "GB", "GB", False, minute=1),
    txn("TXN-INTL", 3000.0, "CHAPS", "WIRE_TRANSFER", "IR", "IR", True, minute=2),
    txn("TXN-CRYPTO", 2000.0, "CARD", "CRYPTO", "GB", "GB", False, minute=3),
    txn("TXN-ROUND", 10000.0, "BACS", "MONEY_TRANSFER", "GB", "RU", False, minute=4),
    txn("TXN-SAR", 25000.0, "CHAPS", "WIRE_TRANSFER", "KP", "KP", True, minute=5),
]


def test_six_fixture_rows_give_six_kpis_and_one_summary(make_feed):
    k = kpis.hourly_kpis(score_transactions(make_feed(SIX)))
    assert k.count() == 6
    summary = kpis.executive_summary(kpis.kpi_dashboard(k), as_of=T0).collect()
    assert len(summary) == 1
    s = summary[0]
    assert s["total_transactions"] == 6
    assert s["total_value_gbp"] == pytest.approx(47549.99)
    assert s["total_sar_events"] == 2
    assert s["sar_rate_pct"] == pytest.approx(33.3333)
    assert s["avg_risk_score"] == pytest.approx(0.4917)
    assert s["max_single_txn_gbp"] == 25000.0


def test_six_scores_of_point_four_show_amber(make_feed):
    rows = [txn(f"E{i}", 10.0, category="CRYPTO", intl=True, minute=i) for i in range(6)]
    dash = kpis.kpi_dashboard(kpis.hourly_kpis(score_transactions(make_feed(rows)))).collect()
    assert len(dash) == 1 and dash[0]["rag_status"] == "Amber" and dash[0]["avg_risk_score"] == 0.4


def test_nan_amount_poisons_money_kpis(make_feed):
    rows = [txn("N1", float("nan"), minute=0), txn("N2", 10.0, minute=1)]
    r = kpis.hourly_kpis(score_transactions(make_feed(rows))).filter("risk_label = 'ELEVATED'").first()
    assert all(math.isnan(r[c]) for c in ("total_amount_gbp", "avg_amount_gbp", "max_amount_gbp"))


def test_weighted_summary_excludes_as_of_hour(make_feed):
    rows = [txn("W1", 10.0, minute=0), txn("W2", 10.0, minute=70, intl=True)]
    k = kpis.hourly_kpis(score_transactions(make_feed(rows)))
    s = kpis.executive_summary_weighted(k, as_of=T0 + dt.timedelta(hours=1)).collect()
    assert [r["total_transactions"] for r in s] == [1]


def _kpi(spark, rows):
    schema = ("hour_bucket timestamp, transaction_type string, risk_label string, transaction_count bigint, "
              "total_amount_gbp double, avg_amount_gbp double, max_amount_gbp double, avg_risk_score double, "
              "sar_count bigint, calculated_at timestamp")
    return spark.createDataFrame([(T0 + dt.timedelta(hours=h), t, lab, n, 1.0, 1.0, 1.0, 0.0, 0, T0)
                                  for h, t, lab, n in rows], schema)


def test_keyed_upsert_semantics(spark):
    target = _kpi(spark, [(0, "CARD", "LOW", 1), (1, "CARD", "LOW", 2), (2, None, "LOW", 3)])
    source = _kpi(spark, [(1, "CARD", "LOW", 20), (3, "FPS", "LOW", 30), (2, None, "LOW", 40)])
    out = keyed_upsert(target, source, KPI_KEYS)
    got = sorted((r["hour_bucket"].hour if r["hour_bucket"].tzinfo is None else r["hour_bucket"].hour,
                  r["transaction_type"] or "", r["transaction_count"]) for r in out.collect())
    base = T0.hour
    assert got == sorted([(base, "CARD", 1), (base + 1, "CARD", 20), (base + 2, "", 3), (base + 3, "FPS", 30),
                          (base + 2, "", 40)])
    # Re-applying a source whose keys are complete changes nothing.
    complete = source.filter("transaction_type IS NOT NULL")
    once = keyed_upsert(target, complete, KPI_KEYS)
    twice = keyed_upsert(once, complete, KPI_KEYS)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    dup = _kpi(spark, [(1, "CARD", "LOW", 1), (1, "CARD", "LOW", 2)])
    with pytest.raises(Exception, match="duplicate key"):
        keyed_upsert(target, dup, KPI_KEYS).collect()
    diff = {r["change"] for r in upsert_diff(target, source, KPI_KEYS, ["transaction_count"]).collect()}
    assert diff == {"NEW", "CHANGED", "STALE"}


def test_sar_queue_refresh_keeps_status_and_trigger_time(spark, make_feed):
    from payrisk.functions.hashing import hash_pii

    silver = score_transactions(hash_pii(make_feed(SIX), "test-salt"))
    decisions = spark.createDataFrame(
        [(1, "TXN-SAR", " submitted ", T0 + dt.timedelta(hours=1), "ANL-1", None),
         (2, "TXN-SAR", "DISMISSED", T0 + dt.timedelta(hours=1), "ANL-2", None),
         (3, "TXN-GONE", "SUBMITTED", T0, None, None)],
        "decision_id bigint, transaction_id string, sar_status string, decided_at timestamp, analyst_ref string, "
        "note string",
    )
    first = sar.refresh_sar_queue(silver, decisions, triggered_at=F.lit(T0).cast("timestamp"))
    status = {r["transaction_id"]: r["sar_status"] for r in first.collect()}
    assert status == {"TXN-ROUND": "PENDING_NCA_REVIEW", "TXN-SAR": "DISMISSED"}
    later = sar.refresh_sar_queue(silver, decisions.limit(0), existing=first,
                                  triggered_at=F.lit(T0 + dt.timedelta(days=1)).cast("timestamp"))
    again = {r["transaction_id"]: (r["sar_status"], r["sar_triggered_at"]) for r in later.collect()}
    before = {r["transaction_id"]: r["sar_triggered_at"] for r in first.collect()}
    assert again["TXN-SAR"][0] == "DISMISSED" and again["TXN-ROUND"][0] == "PENDING_NCA_REVIEW"
    # A later run keeps each queued entry's first trigger time.
    assert {k: v[1] for k, v in again.items()} == before


def test_deduplicate_keeps_earliest_and_null_ids(make_feed):
    rows = [
        txn("D1", 10.0, minute=0, seq=5, arrival_delay_s=10),
        txn("D1", 10.0, minute=0, seq=9, arrival_delay_s=5),   # earlier arrival wins
        txn("D1", 10.0, minute=0, seq=9, arrival_delay_s=5),   # exact repeat
        txn(None, 10.0, minute=1, seq=1), txn(None, 10.0, minute=1, seq=1),
    ]
    out = deduplicate(make_feed(rows)).collect()
    assert len(out) == 3
    assert [r["sequence_number"] for r in out if r["transaction_id"] == "D1"] == [9]
    rep = duplicate_delivery_report(make_feed(rows)).collect()
    assert [(r["row_count"], r["extra_copies"], r["exact_repeats"], r["distinct_ids"]) for r in rep] == [(3, 2, 1, 1)]


def test_half_penny_means_round_half_up(make_feed):
    # 2153.70 / 4 = 538.425 exactly; -538.425 rounds away from zero.
    amounts = [1933.91, 100.0, 60.0, 59.79]
    rows = [txn(f"H{i}", a, ttype="FPS", minute=i) for i, a in enumerate(amounts)]
    rows += [txn(f"N{i}", -a, ttype="BACS", minute=i) for i, a in enumerate(amounts)]
    dash = {r["transaction_type"]: r for r in kpis.kpi_dashboard(kpis.hourly_kpis(score_transactions(make_feed(rows))))
            .filter("risk_label = 'LOW'").collect()}
    assert dash["FPS"]["avg_amount_gbp"] == 538.43 and dash["FPS"]["total_amount_gbp"] == 2153.7
    assert dash["BACS"]["avg_amount_gbp"] == -538.43


def test_repeated_target_keys_are_not_multiplied(spark):
    target = _kpi(spark, [(0, "CARD", "LOW", 1), (0, "CARD", "LOW", 2), (5, "FPS", "LOW", 7), (5, "FPS", "LOW", 7)])
    source = _kpi(spark, [(0, "CARD", "LOW", 10)])
    out = sorted((r["transaction_type"], r["transaction_count"]) for r in keyed_upsert(target, source, KPI_KEYS).collect())
    assert out == [("CARD", 10), ("FPS", 7), ("FPS", 7)]
    diff = sorted((r["transaction_type"], r["change"], r["stored_count"], r["fresh_count"])
                  for r in upsert_diff(target, source, KPI_KEYS, ["transaction_count"]).collect())
    assert diff == [("CARD", "CHANGED", 2, 10), ("FPS", "STALE", 7, None), ("FPS", "STALE", 7, None)]


@pytest.mark.parametrize("odd", [1e30, -1e26, float("inf"), float("nan")])
def test_kpi_money_survives_any_double(make_feed, odd):
    scored = score_transactions(make_feed([txn("A", odd, minute=1), txn("B", odd, minute=2)]))
    row = kpis.hourly_kpis(scored).first()
    want = [odd + odd, odd, odd]
    assert [row["total_amount_gbp"], row["avg_amount_gbp"], row["max_amount_gbp"]] == pytest.approx(want, nan_ok=True)
