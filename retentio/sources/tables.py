"""Readers for the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_EXTRACT = "customer_extract"
TRANSACTION_EXTRACT = "transaction_extract"
LANDING_FILES = "landing_files"
EXTRACT_FILES = "extract_files"
CITY_CANON = "city_canon"
SEGMENT_PLAYBOOK = "segment_playbook"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
