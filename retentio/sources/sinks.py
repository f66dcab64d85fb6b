"""Writers for snapshot tables: headed UTF-8 CSV and Parquet, partitioned by
ingest date, replacing only the partitions being written."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv_snapshot(df: DataFrame, path: str, date_column: str = "INGEST_DATE") -> None:
    """Write ``df`` as headed, comma-separated UTF-8 text under
    ``<path>/<date_column>=<date>/``; fields holding commas, quotes or line
    breaks are quoted (quotes doubled), NULL is an empty field.  Only the
    partitions of the dates present are replaced."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(date_column)
        .csv(path)
    )


def read_csv_snapshot(spark: SparkSession, path: str, columns: list[str], date_column: str = "INGEST_DATE") -> DataFrame:
    """Read a CSV snapshot back with every column, the date included, as text."""
    schema = StructType([StructField(c, StringType()) for c in columns] + [StructField(date_column, StringType())])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path).select(*columns, date_column)


def write_parquet_by_date(df: DataFrame, path: str, date_column: str = "INGEST_DATE",
                          date: _dt.date | None = None) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``date_column`` (dynamic
    partition overwrite) and return it read back in its column order: the rows
    of ``date`` only, if given, as the folder keeps earlier dates too."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(date_column)
        .parquet(path)
    )
    stored = df.sparkSession.read.parquet(path).select(*df.columns)
    # As a constant, the date needs no sort when these rows are written by date again.
    return stored if date is None else stored.where(F.col(date_column) == F.lit(date)).withColumn(date_column, F.lit(date))
