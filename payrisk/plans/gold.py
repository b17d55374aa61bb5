"""Gold jobs: KPI upserts, the SAR queue refresh, incremental refresh, audit and compaction."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.rules import score_transactions
from payrisk.functions.time import instant_lit
from payrisk.operators import kpis, sar
from payrisk.operators.dedup import deduplicate
from payrisk.operators.upsert import keyed_upsert as merge_rows
from payrisk.operators.upsert import upsert_diff
from payrisk.plans import common
from payrisk.schema import KPI_COLUMNS, KPI_KEYS, LABEL_SAR, SAR_QUEUE_COLUMNS
from payrisk.sources import gold as gold_io
from payrisk.sources.tables import new_run_dir, read_table, table_path
from payrisk.streaming.ingest import read_silver_table

DECISION_SCHEMA = (
    "decision_id bigint, transaction_id string, sar_status string, decided_at timestamp, analyst_ref string, "
    "note string"
)


def _fresh_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.hourly_kpis(common.silver_unhashed(spark, base_dir)).select(*KPI_COLUMNS)


def _stored_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kpi_snapshot").select(*KPI_COLUMNS)


def keyed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored KPI rows with freshly computed hourly KPIs upserted on their key."""
    fresh = kpis.hourly_kpis(score_transactions(common.valid_feed(spark, base_dir))).select(*KPI_COLUMNS)
    return merge_rows(_stored_kpis(spark, base_dir), fresh, KPI_KEYS)


def gold_refresh(
    spark: SparkSession,
    base_dir: str,
    salt: str = common.DEFAULT_SALT,
    output_dir: str | None = None,
    queue_dir: str | None = None,
) -> DataFrame:
    """The hourly gold job: rebuild KPIs from de-duplicated silver, upsert them, refresh the SAR queue.

    Reads the stored KPI table, writes the upserted KPI table clustered by
    `hour_bucket` and the refreshed SAR queue clustered by `event_timestamp`
    into `output_dir` (a new run folder by default), records the run's SAR
    count, and returns the KPI table as written. With `queue_dir`, the SAR queue
    stored there is the one refreshed: its entries keep their trigger times and statuses.
    """
    out = output_dir or new_run_dir(spark, "gold-refresh")
    # Silver feeds both gold tables; keep it for the second use instead of de-duplicating twice.
    silver = common.silver(spark, base_dir, salt).persist(StorageLevel.MEMORY_AND_DISK)
    fresh = kpis.hourly_kpis(silver).select(*KPI_COLUMNS)
    upserted = merge_rows(_stored_kpis(spark, base_dir), fresh, KPI_KEYS)
    kpi_path = f"{out}/fraud_kpis"
    gold_io.write_clustered(upserted, kpi_path, "hour_bucket", persist=True)
    queued = spark.read.parquet(queue_dir) if queue_dir else None
    queue = sar.refresh_sar_queue(silver, read_table(spark, base_dir, "sar_decisions"), queued)
    observed = Observation("sar_count")
    queue = queue.observe(observed, F.count_if(F.col("risk_label") == F.lit(LABEL_SAR)).alias("sar_count"))
    gold_io.write_clustered(queue.select(*SAR_QUEUE_COLUMNS), f"{out}/sar_queue", "event_timestamp", persist=True)
    silver.unpersist()
    sar_entries = observed.get["sar_count"]
    gold_io.write_text(spark, f"{out}/_run_summary.json", json.dumps({"sar_count": int(sar_entries)}))
    return spark.read.parquet(kpi_path).select(*KPI_COLUMNS)


def run_gold_job(
    spark: SparkSession,
    silver: DataFrame,
    decisions: DataFrame | None,
    gold_root: str,
    run_time: str | None = None,
) -> int:
    """The hourly gold job against live tables under `gold_root`, upserted in place.

    KPIs are rebuilt from de-duplicated silver and upserted into
    `<gold_root>/fraud_kpis`; SAR-eligible rows are upserted into
    `<gold_root>/sar_queue`, keeping each queued entry's first trigger time and
    its status unless an analyst decision now exists. Both tables are partitioned
    by date and clustered by their time column; a run rewrites only the dates its
    rows touch. Returns the number of SAR-eligible rows in the run.
    """
    stamp = instant_lit(run_time) if run_time else F.current_timestamp()
    if decisions is None:
        decisions = spark.createDataFrame([], DECISION_SCHEMA)
    silver = silver.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kpi_rows = kpis.hourly_kpis(silver, stamp).select(*KPI_COLUMNS)
        gold_io.upsert_partitioned(spark, kpi_rows, f"{gold_root}/fraud_kpis", KPI_KEYS, "hour_bucket",
                                   f"{gold_root}/_staging")
        queue_rows = sar.build_sar_queue(silver, stamp)
        sar_entries = queue_rows.count()

        def merge_queue(existing, _source):
            return sar.refresh_sar_queue(silver, decisions, existing, stamp).select(*SAR_QUEUE_COLUMNS)

        gold_io.upsert_partitioned(spark, queue_rows, f"{gold_root}/sar_queue", ["transaction_id"],
                                   "event_timestamp", f"{gold_root}/_staging", merge=merge_queue)
    finally:
        silver.unpersist()
    return int(sar_entries)


def run_gold_job_from_silver_table(
    spark: SparkSession, silver_path: str, gold_root: str, decisions_path: str | None = None
) -> int:
    """The hourly gold job over a silver table written by the ingest stream.

    Silver is de-duplicated by transaction id (earliest arrival) before use, so
    redeliveries are counted once.
    """
    silver = deduplicate(read_silver_table(spark, silver_path), keep_null_keys=False)
    decisions = spark.read.parquet(decisions_path) if decisions_path else None
    return run_gold_job(spark, silver, decisions, gold_root)


def gold_initial_load(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """First gold run: create the KPI table from all of silver, clustered by hour, partitioned by date."""
    out = output_dir or new_run_dir(spark, "gold-initial")
    path = f"{out}/fraud_kpis"
    gold_io.upsert_partitioned(spark, _fresh_kpis(spark, base_dir), path, KPI_KEYS, "hour_bucket", out)
    return spark.read.parquet(path).select(*KPI_COLUMNS)


def kpi_incremental_refresh(spark: SparkSession, base_dir: str, since: str = "2024-01-20T00:00:00Z") -> DataFrame:
    """KPIs of only the hours that received arrivals at or after `since`.

    The feed is aggregated once; hours are chosen on the small aggregated table.
    """
    silver = common.silver_unhashed(spark, base_dir)
    return kpis.hourly_kpis(silver, arrived_since=instant_lit(since)).select(*KPI_COLUMNS)


def kpi_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a gold run would add, change, keep or leave stale in the stored KPI table."""
    return upsert_diff(
        _stored_kpis(spark, base_dir),
        _fresh_kpis(spark, base_dir),
        KPI_KEYS,
        ["transaction_count", "total_amount_gbp", "sar_count"],
    )


def gold_compaction(
    spark: SparkSession,
    base_dir: str,
    target_files: int | None = None,
    output_dir: str | None = None,
    table: str = "kpi_snapshot",
    cluster_by: str = "hour_bucket",
) -> DataFrame:
    """Rewrite a gold table into few files range-clustered by its time column, rows unchanged.

    Writes to a new location; the caller switches readers over and drops the old
    folder, so a streaming sink's folder is never rewritten in place.
    """
    source_path = table_path(base_dir, table)
    files = target_files or gold_io.target_file_count(gold_io.folder_bytes(spark, source_path))
    out = output_dir or new_run_dir(spark, "gold-compaction")
    path = f"{out}/{table}"
    gold_io.write_clustered(spark.read.parquet(source_path), path, cluster_by, files)
    return spark.read.parquet(path)


KPI_SNAPSHOT_DIFF_SQL = f"""
WITH {common.SILVER_CTE_SQL},
fresh AS (
  SELECT to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS hour_bucket, transaction_type, risk_label,
         count(transaction_id)::BIGINT AS transaction_count, sum(amount_gbp) AS total_amount_gbp,
         count(*) FILTER (WHERE risk_label = 'SAR_ELIGIBLE')::BIGINT AS sar_count
  FROM silver GROUP BY ALL
),
matches AS (
  SELECT f.hour_bucket, f.transaction_type, f.risk_label, max(s.transaction_count) AS stored_count,
         count(*) FILTER (WHERE NOT (s.transaction_count IS NOT DISTINCT FROM f.transaction_count
           AND s.total_amount_gbp IS NOT DISTINCT FROM f.total_amount_gbp
           AND s.sar_count IS NOT DISTINCT FROM f.sar_count)) AS differing
  FROM fresh f JOIN kpi_snapshot s
    ON s.hour_bucket = f.hour_bucket AND s.transaction_type = f.transaction_type AND s.risk_label = f.risk_label
  GROUP BY ALL
)
SELECT f.hour_bucket, f.transaction_type, f.risk_label,
       CASE WHEN m.hour_bucket IS NULL THEN 'NEW' WHEN m.differing = 0 THEN 'SAME' ELSE 'CHANGED' END AS change,
       m.stored_count, f.transaction_count AS fresh_count
FROM fresh f LEFT JOIN matches m
  ON m.hour_bucket = f.hour_bucket AND m.transaction_type = f.transaction_type AND m.risk_label = f.risk_label
UNION ALL
SELECT s.hour_bucket, s.transaction_type, s.risk_label, 'STALE', s.transaction_count, NULL::BIGINT
FROM kpi_snapshot s
WHERE NOT EXISTS (
  SELECT 1 FROM fresh f
  WHERE s.hour_bucket = f.hour_bucket AND s.transaction_type = f.transaction_type AND s.risk_label = f.risk_label)
"""

# The upserted KPI table without `calculated_at`: stored rows whose key no fresh row
# matches (NULL keys never match), plus every fresh row from de-duplicated silver.
GOLD_REFRESH_VALUES_SQL = f"""
WITH {common.SILVER_CTE_SQL},
labelled AS (SELECT * FROM silver),
{common.KPI_CTE_SQL}
SELECT hour_bucket, transaction_type, risk_label, transaction_count::BIGINT AS transaction_count, total_amount_gbp,
       CASE WHEN nans > 0 THEN 'NaN'::DOUBLE ELSE cents / 100.0 / n END AS avg_amount_gbp, max_amount_gbp,
       avg_risk_score, sar_count::BIGINT AS sar_count
FROM kpis
UNION ALL
SELECT s.hour_bucket, s.transaction_type, s.risk_label, s.transaction_count, s.total_amount_gbp, s.avg_amount_gbp,
       s.max_amount_gbp, s.avg_risk_score, s.sar_count
FROM kpi_snapshot s
WHERE NOT EXISTS (
  SELECT 1 FROM kpis k
  WHERE k.hour_bucket = s.hour_bucket AND k.transaction_type = s.transaction_type AND k.risk_label = s.risk_label)
"""

# Stored KPI rows with hourly KPIs of the valid feed upserted, without `calculated_at`.
KEYED_UPSERT_VALUES_SQL = f"""
WITH src AS (SELECT * FROM transactions WHERE {common.VALID_FILTER_SQL}),
scored AS ({common.SCORED_SQL}),
labelled AS (SELECT *, {common.LABEL_SQL} AS risk_label FROM scored),
{common.KPI_CTE_SQL}
SELECT hour_bucket, transaction_type, risk_label, transaction_count::BIGINT AS transaction_count, total_amount_gbp,
       CASE WHEN nans > 0 THEN 'NaN'::DOUBLE ELSE cents / 100.0 / n END AS avg_amount_gbp, max_amount_gbp,
       avg_risk_score, sar_count::BIGINT AS sar_count
FROM kpis
UNION ALL
SELECT s.hour_bucket, s.transaction_type, s.risk_label, s.transaction_count, s.total_amount_gbp, s.avg_amount_gbp,
       s.max_amount_gbp, s.avg_risk_score, s.sar_count
FROM kpi_snapshot s
WHERE NOT EXISTS (
  SELECT 1 FROM kpis k
  WHERE k.hour_bucket = s.hour_bucket AND k.transaction_type = s.transaction_type AND k.risk_label = s.risk_label)
"""

# KPIs of de-duplicated silver for the hours with arrivals since 2024-01-20, without `calculated_at`.
KPI_INCREMENTAL_REFRESH_VALUES_SQL = f"""
WITH {common.SILVER_CTE_SQL},
affected AS (
  SELECT DISTINCT to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS hour_bucket FROM silver
  WHERE enqueued_time >= TIMESTAMPTZ '2024-01-20 00:00:00+00'
),
labelled AS (
  SELECT * FROM silver WHERE to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) IN (SELECT * FROM affected)
),
{common.KPI_CTE_SQL}
SELECT hour_bucket, transaction_type, risk_label, transaction_count::BIGINT AS transaction_count, total_amount_gbp,
       CASE WHEN nans > 0 THEN 'NaN'::DOUBLE ELSE cents / 100.0 / n END AS avg_amount_gbp, max_amount_gbp,
       avg_risk_score, sar_count::BIGINT AS sar_count
FROM kpis
"""
