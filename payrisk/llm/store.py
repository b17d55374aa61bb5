"""Intermediate results that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.sources.tables import new_run_dir, session_conf, shared_root

#: A saved result no longer needs the shuffle files it came from.
CLEAN_UP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def saved(rows: DataFrame) -> DataFrame:
    """Compute rows once into the shared checkpoint folder and cut their lineage."""
    shared_root(rows.sparkSession)
    with session_conf(rows.sparkSession, CLEAN_UP):
        return rows.select("*").checkpoint()  # a new DataFrame takes up the setting


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Like ``saved``, but as a compressed table: for whole texts that several steps read."""
    path = new_run_dir(rows.sparkSession, name)
    with session_conf(rows.sparkSession, CLEAN_UP):
        rows.select("*").write.mode("append").option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)
