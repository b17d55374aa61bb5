"""Reporting views for SQL users over the stored gold and dead-letter tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import kpis, quality, sar
from payrisk.plans import common
from payrisk.plans.gold import run_gold_job_from_silver_table
from payrisk.plans.streams import run_ingest_job
from payrisk.sources.tables import table_path
from payrisk.streaming import ingest

# Stored layouts, stated so that a table without rows can be read too.
KPI_SCHEMA = """hour_bucket timestamp, transaction_type string, risk_label string, transaction_count bigint,
    total_amount_gbp double, avg_amount_gbp double, max_amount_gbp double, avg_risk_score double, sar_count bigint,
    calculated_at timestamp"""
SAR_QUEUE_SCHEMA = """transaction_id string, iban_hash string, counterparty_iban_hash string, amount_gbp double,
    transaction_type string, merchant_category string, country_code string, event_timestamp timestamp,
    risk_score double, risk_label string, sar_triggered_at timestamp, sar_status string"""


def register_reporting_views(
    spark: SparkSession, gold_root: str, dead_letters: DataFrame, as_of: str = kpis.DEFAULT_AS_OF
) -> None:
    """Register the four reporting views over the tables that the gold job keeps under `gold_root`."""
    dashboard = kpis.kpi_dashboard(spark.read.schema(KPI_SCHEMA).parquet(f"{gold_root}/fraud_kpis"))
    dashboard.createOrReplaceTempView("vw_fraud_kpis")
    queue = spark.read.schema(SAR_QUEUE_SCHEMA).parquet(f"{gold_root}/sar_queue")
    sar.pending_sars(queue).createOrReplaceTempView("vw_sar_queue")
    quality.pending_review(dead_letters).createOrReplaceTempView("vw_dead_letter")
    kpis.executive_summary(dashboard, as_of).createOrReplaceTempView("vw_executive_summary")


def gold_reporting_views(
    spark: SparkSession, base_dir: str, as_of: str = kpis.DEFAULT_AS_OF, salt: str = common.DEFAULT_SALT
) -> DataFrame:
    """Ingest the stored envelopes, run the gold job, register the views, and count what each one shows."""
    layout = run_ingest_job(spark, base_dir, salt)
    gold_root = layout.table("gold")
    run_gold_job_from_silver_table(spark, layout.silver, gold_root, table_path(base_dir, "sar_decisions"))
    register_reporting_views(spark, gold_root, ingest.read_dead_letter(spark, layout), as_of)

    def shown(view: str, category: Column, amount: Column) -> DataFrame:
        rows = spark.table(view).select(category.alias("category"), amount.cast("double").alias("amount_gbp"))
        totals = rows.groupBy("category").agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount_gbp").alias("amount_gbp"))
        return totals.select(F.lit(view).alias("view_name"), "category", "row_count", "amount_gbp")

    return reduce(
        DataFrame.unionByName,
        [
            shown("vw_fraud_kpis", F.col("rag_status"), F.col("total_amount_gbp")),
            shown("vw_sar_queue", F.col("transaction_type"), F.col("amount_gbp")),
            shown("vw_dead_letter", F.col("failure_category"), F.lit(None)),
            shown("vw_executive_summary", F.date_format("report_date", "yyyy-MM-dd"), F.col("total_value_gbp")),
        ],
    )
