"""Table access by folder, and scratch/output folders for jobs that write tables."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Written timestamps carry min/max statistics (INT96 has none), so readers can
# skip files and row groups by time.
WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str] = WRITE_CONF) -> Iterator[None]:
    """Apply SQL settings for the duration of a write (or a stream start), then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` in a folder holding one `<name>.parquet` per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Taken from `spark.checkpoint.dir`. When it is unset, a folder is created only
    for a local-mode session (tests); a cluster without one is a configuration error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="payrisk-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder, unique to this run, under the shared root."""
    root = shared_root(spark)
    path = os.path.join(root, "payrisk-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
