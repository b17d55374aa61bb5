"""Gold tables on plain Parquet: clustered writes and partition-scoped upserts.

Parquet has no MERGE, so an upsert rewrites only the date partitions the new
rows touch: the merged rows of those dates are staged in a new folder first
(a job may not overwrite a path it is reading), then swapped in with dynamic
partition overwrite. This assumes a single writer per table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.time import utc_date
from payrisk.operators.upsert import keyed_upsert
from payrisk.sources.tables import WRITE_CONF, session_conf

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (a run record) without running a Spark job."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files of a written table (hidden and marker files skipped)."""
    return sorted(f for f in spark.read.parquet(path).inputFiles())


def target_file_count(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: str,
    files: int | None = None,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    persist: bool = False,
) -> None:
    """Write `df` range-partitioned on `cluster_by`, into at most `files` files when given.

    Without `files`, adaptive execution sizes the ranges from the measured data
    (`spark.sql.adaptive.advisoryPartitionSizeInBytes`), so the file count grows
    with the table instead of funnelling it through a fixed number of tasks.

    Range partitioning gives each file its own slice of `cluster_by`, so readers
    skip files by their min/max statistics; rows are sorted within each file.
    Range boundaries come from a sampling pass over the input; with `persist`
    an expensive input (an aggregate, a join) is kept on executors for that pass
    instead of being computed twice.
    """
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if files is None:
        ranged = df.repartitionByRange(F.col(cluster_by))
    else:
        ranged = df.repartitionByRange(max(1, int(files)), F.col(cluster_by))
    clustered = ranged.sortWithinPartitions(cluster_by)
    writer = clustered.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        with session_conf(df.sparkSession):
            writer.parquet(path)
    finally:
        if persist:
            df.unpersist()


def upsert_partitioned(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    time_col: str,
    staging_root: str,
    preserve: Sequence[str] = (),
    files: int | None = None,
    merge=None,
) -> None:
    """Upsert `source` into the date-partitioned table at `path` (created when absent).

    The table is partitioned by `<time_col>_date`; only dates present in the
    source are read, merged, staged and overwritten. `merge(existing, source)`
    replaces the default keyed upsert when a table needs its own merge rule.
    """
    date_col = f"{time_col}_date"
    src = source.withColumn(date_col, utc_date(time_col))
    if not path_exists(spark, path):
        first = merge(None, source) if merge else source
        write_clustered(first.withColumn(date_col, utc_date(time_col)), path, time_col, files,
                        partition_by=[date_col], persist=True)
        return
    target = spark.read.schema(src.schema).parquet(path)  # an empty first write leaves no file to infer from
    dates = src.select(date_col).distinct()
    affected = target.join(dates, date_col, "left_semi")
    if merge:
        merged = merge(affected.select(*source.columns), source).withColumn(date_col, utc_date(time_col))
    else:
        merged = keyed_upsert(affected.select(*src.columns), src, keys, preserve)
    staging = f"{staging_root}/_staging-{uuid.uuid4().hex[:12]}"
    write_clustered(merged, staging, time_col, files, partition_by=[date_col], persist=True)
    staged = spark.read.schema(src.schema).parquet(staging)
    with session_conf(spark, {**WRITE_CONF, "spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        staged.select(*src.columns).write.mode("overwrite").partitionBy(date_col).parquet(path)
    fs, staged_path = _fs_path(spark, staging)
    fs.delete(staged_path, True)
