"""Incremental merge of a customer snapshot into the silver customer table.

The stored table keeps appended versions (see :mod:`retentio.sources.versioned`).
A merge appends, as a new version, only the incoming rows that are new or
differ from the stored row of their id (any column, NULL-safe, the ingest
date included); unchanged rows are never rewritten.  Merging the same
snapshot again finds nothing to append.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators.silver import SILVER_CUSTOMER_COLUMNS
from retentio.sources import versioned

KEY = "ID_PESSOA"


def one_row_per_id(customers: DataFrame) -> DataFrame:
    """One row per non-NULL id (of several, the greatest, so that the order of rows never matters)."""
    values = [c for c in customers.columns if c != KEY]
    return (
        customers.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max(F.struct(*values)).alias("_r"))
        .select(KEY, *[F.col(f"_r.{c}").alias(c) for c in values])
    )


def changed_rows(incoming: DataFrame, current: DataFrame | None) -> DataFrame:
    """Incoming rows that are new or differ from the current row of their id."""
    rows = one_row_per_id(incoming.select(*SILVER_CUSTOMER_COLUMNS))
    if current is None:
        return rows
    cur = current.select(*[F.col(c).alias(f"_cur_{c}") for c in SILVER_CUSTOMER_COLUMNS])
    joined = rows.join(cur, rows[KEY] == cur[f"_cur_{KEY}"], "left")
    same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"_cur_{c}")) for c in SILVER_CUSTOMER_COLUMNS if c != KEY],
    )
    return joined.where(F.col(f"_cur_{KEY}").isNull() | ~same).select(*SILVER_CUSTOMER_COLUMNS)


def merge_snapshot(spark: SparkSession, incoming: DataFrame, table_path: str) -> int:
    """Merge ``incoming`` silver customer rows into the table at
    ``table_path``; returns the version written (or the current one when
    nothing changed)."""
    last = versioned.last_version(spark, table_path)
    current = None if last is None else current_table(spark, table_path)
    delta = changed_rows(incoming, current).cache()
    try:
        if last is not None and delta.limit(1).count() == 0:
            return last
        version = 0 if last is None else last + 1
        versioned.write_version(delta, table_path, version)
        return version
    finally:
        delta.unpersist()


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table: the newest row of each id."""
    return versioned.read_latest(spark, table_path, [KEY]).select(*SILVER_CUSTOMER_COLUMNS)
