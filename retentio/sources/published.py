"""Stored tables that are replaced as a whole.

A new version is written in full beside the old one; then one more line in the
folder's journal names the folders of all tables written together.  Readers
follow the newest line, so they see either all new tables or all earlier ones,
and a write that fails or is stopped changes nothing.  Earlier versions stay on
disk.  One writer at a time may publish to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JOURNAL = "number long, tables map<string,string>"


def _journal(spark: SparkSession, root: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/journal")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], JOURNAL)
    return spark.read.schema(JOURNAL).json(f"{root}/journal")


def folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The present folder of every table published under ``root``."""
    named = _journal(spark, root).select("number", F.explode("tables").alias("name", "folder"))
    return {r.name: f"{root}/{r.folder}" for r in named.groupBy("name").agg(F.max_by("folder", "number").alias("folder")).collect()}


def publish(root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the named tables under ``root`` together; returns them read back."""
    root = root.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    places = {name: f"{name}/{uuid.uuid4().hex}" for name in tables}
    for name, df in tables.items():
        df.write.option("compression", "zstd").parquet(f"{root}/{places[name]}")
    last = _journal(spark, root).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, places)], JOURNAL).coalesce(1).write.mode("append").json(f"{root}/journal")
    return {name: spark.read.parquet(f"{root}/{place}") for name, place in places.items()}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The present version of a table; KeyError if none was published."""
    return spark.read.parquet(folders(spark, root.rstrip("/"))[name])
