"""Keyed tables kept as appended versions (merge on read).

A write adds the changed rows of one version under ``version=<n>``; rows of
other versions are never rewritten.  Reading resolves, per key, the row of
the greatest version with one grouped aggregate.  Writing the same version
again replaces only that version's folder, so a replayed write is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def write_version(rows: DataFrame, path: str, version: int) -> None:
    """Store ``rows`` as version ``version`` of the table at ``path``."""
    (
        rows.withColumn(VERSION, F.lit(version).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(VERSION)
        .parquet(path)
    )


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def latest_of(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Newest version of each key (NULL keys form one group)."""
    values = [c for c in versions.columns if c not in keys and c != VERSION]
    newest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values, VERSION), F.col(VERSION)).alias("_row")
    )
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values], F.col(f"_row.{VERSION}").alias(VERSION))


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    return latest_of(read_versions(spark, path), keys)


def last_version(spark: SparkSession, path: str) -> int | None:
    """The greatest version stored at ``path``, or None for a new table."""
    try:
        return read_versions(spark, path).agg(F.max(VERSION)).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
