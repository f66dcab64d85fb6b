"""Daily full copies of a table, kept as one history.

A copy differs little from the one before, so only changes are stored: how often
each row occurs, and over which run of landed days.  Every day that is folded in
adds one table with the rows that begin on it and those that ended the day before.
No table is written again, and each appears as a whole or not at all, so a stopped
run neither loses nor repeats a day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.sources import published

CHANGES = "changes/"


def folded_days(spark: SparkSession, root: str) -> list[_dt.date]:
    """The days that the history under ``root`` holds, in order."""
    return sorted(_dt.date.fromisoformat(name.removeprefix(CHANGES)) for name in published.folders(spark, root) if name.startswith(CHANGES))


def fold_in(rows: DataFrame, day: _dt.date, root: str) -> None:
    """Add the full copy that landed on ``day``, after all days folded in so far.

    Needs no earlier copy, only the stored changes.  A day that is already part of
    the history changes nothing; ValueError if an earlier day is missing, as the
    days after it have been compared without it."""
    spark, columns = rows.sparkSession, rows.columns
    days = folded_days(spark, root)
    if day in days:
        return
    if days and day < days[-1]:
        raise ValueError(f"{day} landed before {days[-1]}, which the history already holds")
    none = lambda kind: F.lit(None).cast(kind)
    both = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_new")).select(
        *columns, none("long").alias("copies"), none("date").alias("valid_from"), "_new")
    if days:
        both = both.unionByName(history(spark, root).where("valid_to is null").drop("valid_to").withColumn("_new", none("long")))
    # Grouping, unlike a join, takes nulls as equal.
    merged = both.groupBy(*columns).agg(*(F.max(c).alias(c) for c in ("copies", "valid_from", "_new")))
    ended = F.struct("copies", "valid_from", F.lit(days[-1] if days else None).cast("date").alias("valid_to"))
    begun = F.struct(F.col("_new").alias("copies"), F.lit(day).alias("valid_from"), none("date").alias("valid_to"))
    changes = merged.where(~F.col("copies").eqNullSafe(F.col("_new"))).select(
        *columns, F.inline(F.filter(F.array(ended, begun), lambda run: run["copies"].isNotNull())))
    published.publish(root, {f"{CHANGES}{day}": changes})


def history(spark: SparkSession, root: str) -> DataFrame:
    """Every row with its number of ``copies`` from ``valid_from`` to ``valid_to``
    (null: up to the newest day)."""
    changes = spark.read.parquet(*(folder for name, folder in published.folders(spark, root).items() if name.startswith(CHANGES)))
    # A run that has ended is stored twice: when it began, and with its last day.
    return changes.groupBy(*changes.columns[:-1]).agg(F.max("valid_to").alias("valid_to"))


def copy_of(spark: SparkSession, root: str, day: _dt.date) -> DataFrame:
    """The full copy that landed on ``day``."""
    valid = history(spark, root).where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day))))
    return valid.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies", "valid_from", "valid_to")
