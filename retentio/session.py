"""Spark session settings and the shared work folder of the jobs.

Jobs that write (landings, manifests, CSV snapshots, silver and gold tables,
streaming checkpoints) do so under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, so every executor sees the same files and lineage
can be cut with written tables.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE coalesces small shuffles, splits skewed
# join partitions and turns joins whose build side proves small at run time
# into broadcast joins; Parquet MIN/MAX/COUNT can be answered from footers;
# streaming state (one entry per customer) lives in RocksDB on local disk
# instead of the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a session (runtime settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing jobs need a folder that every
    executor can reach and that outlives a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name: give it a
        # folder of its own (on a cluster the setting is required).
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retentio-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that write tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`work_root`."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/retentio/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def tables_root(spark: SparkSession) -> str:
    """Where jobs keep the tables that each run replaces."""
    return f"{work_root(spark)}/retentio/tables"
