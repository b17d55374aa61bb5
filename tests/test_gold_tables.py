"""Gold tables on Parquet: partition-scoped upserts and range-clustered rewrites."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from payrisk.schema import KPI_COLUMNS, KPI_KEYS
from payrisk.sources import gold as gold_io

from .conftest import T0

SCHEMA = ("hour_bucket timestamp, transaction_type string, risk_label string, transaction_count bigint, "
          "total_amount_gbp double, avg_amount_gbp double, max_amount_gbp double, avg_risk_score double, "
          "sar_count bigint, calculated_at timestamp")


def _rows(spark, spec):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(hours=h), t, "LOW", n, float(n), 1.0, 1.0, 0.0, 0, T0) for h, t, n in spec], SCHEMA
    )


def _table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*KPI_COLUMNS).collect())


def test_upsert_creates_then_rewrites_only_touched_dates(spark, tmp_path):
    path = str(tmp_path / "kpis")
    first = _rows(spark, [(0, "CARD", 1), (1, "FPS", 2), (30, "CARD", 3)])  # two dates
    gold_io.upsert_partitioned(spark, first, path, KPI_KEYS, "hour_bucket", str(tmp_path))
    assert _table(spark, path) == sorted(tuple(r) for r in first.collect())
    gold_io.upsert_partitioned(spark, first, path, KPI_KEYS, "hour_bucket", str(tmp_path))
    assert _table(spark, path) == sorted(tuple(r) for r in first.collect())
    before = sorted(p.name for p in (tmp_path / "kpis" / "hour_bucket_date=2024-01-16").iterdir())
    gold_io.upsert_partitioned(spark, _rows(spark, [(1, "FPS", 20), (2, "BACS", 5)]), path, KPI_KEYS,
                               "hour_bucket", str(tmp_path))
    counts = {(r["transaction_type"], r["hour_bucket"].hour): r["transaction_count"]
              for r in spark.read.parquet(path).collect()}
    assert counts[("FPS", (T0.hour + 1) % 24)] == 20 and len(counts) == 4
    # The untouched date's files were not rewritten.
    assert sorted(p.name for p in (tmp_path / "kpis" / "hour_bucket_date=2024-01-16").iterdir()) == before


def test_clustered_write_has_disjoint_file_ranges(spark, tmp_path):
    rows = _rows(spark, [(h, t, h) for h in range(0, 200, 1) for t in ("CARD", "FPS")]).repartition(7)
    path = str(tmp_path / "clustered")
    gold_io.write_clustered(rows, path, "hour_bucket", 4)
    files = gold_io.data_files(spark, path)
    assert 1 <= len(files) <= 4
    ranges = []
    for f in files:
        stats = pq.ParquetFile(f.replace("file:", "")).metadata
        col = [stats.schema.column(i).name for i in range(stats.num_columns)].index("hour_bucket")
        lo = min(stats.row_group(g).column(col).statistics.min for g in range(stats.num_row_groups))
        hi = max(stats.row_group(g).column(col).statistics.max for g in range(stats.num_row_groups))
        ranges.append((lo, hi))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == rows.count()
    assert spark.read.parquet(path).select(F.sum("transaction_count")).first()[0] == sum(range(200)) * 2


def test_gold_job_upserts_in_place_and_keeps_queue_state(spark, make_feed, tmp_path):
    from payrisk.functions.hashing import hash_pii
    from payrisk.functions.rules import score_transactions
    from payrisk.plans.gold import run_gold_job

    from .conftest import txn

    sar_row = dict(ttype="CHAPS", category="WIRE_TRANSFER", country="KP", ip="KP", intl=True)
    first = [txn("G1", 25000.0, minute=0, **sar_row), txn("G2", 10.0, minute=1)]
    later = first + [txn("G3", 30000.0, minute=2, **sar_row), txn("G4", 20.0, minute=3)]
    decisions = spark.createDataFrame(
        [], "decision_id bigint, transaction_id string, sar_status string, decided_at timestamp, "
            "analyst_ref string, note string")
    root = str(tmp_path / "gold")

    def silver(rows):
        return score_transactions(hash_pii(make_feed(rows), "test-salt"))

    assert run_gold_job(spark, silver(first), decisions, root, run_time="2024-01-15T12:00:00Z") == 1
    review = spark.createDataFrame(
        [(1, "G1", "SUBMITTED", T0, "ANL-1", None)],
        "decision_id bigint, transaction_id string, sar_status string, decided_at timestamp, analyst_ref string, "
        "note string")
    assert run_gold_job(spark, silver(later), review, root, run_time="2024-01-15T13:00:00Z") == 2
    queue = {r["transaction_id"]: r for r in spark.read.parquet(f"{root}/sar_queue").collect()}
    assert set(queue) == {"G1", "G3"}
    assert queue["G1"]["sar_status"] == "SUBMITTED" and queue["G3"]["sar_status"] == "PENDING_NCA_REVIEW"
    assert queue["G1"]["sar_triggered_at"].hour == 12 and queue["G3"]["sar_triggered_at"].hour == 13
    kpi = spark.read.parquet(f"{root}/fraud_kpis")
    assert kpi.groupBy().sum("transaction_count").first()[0] == 4
    assert kpi.count() == kpi.select("hour_bucket", "transaction_type", "risk_label").distinct().count()
