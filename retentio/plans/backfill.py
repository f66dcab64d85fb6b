"""The gold cube of every landed day."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import matching, rfv, silver
from retentio.plans import flow
from retentio.sources import published

log = logging.getLogger(__name__)


def _newest_until(days: list[_dt.date], day: _dt.date) -> _dt.date | None:
    return max((d for d in days if d <= day), default=None)


def refresh_day(spark: SparkSession, tables_dir: str, root: str, day: _dt.date,
                customer_day: _dt.date, transaction_day: _dt.date) -> None:
    """Publish, together, the cube of ``day``, its customer key violations and its city match coverage."""
    standardized = flow.standardized_customers(spark, tables_dir, customer_day)
    customers = silver.silver_customers(standardized)
    cube = rfv.rfv_cube(customers, flow.silver_transaction_rows(spark, tables_dir, transaction_day))
    dated = lambda df: df.select(F.lit(day).alias("snapshot_date"), "*")
    stored = published.publish(root, {
        f"cube/{day}": dated(cube), f"key_violations/{day}": dated(silver.primary_key_violations(customers)),
        f"match_coverage/{day}": dated(matching.match_coverage(standardized))})
    coverage, violations = stored[f"match_coverage/{day}"].first(), stored[f"key_violations/{day}"].count()
    log.warning("%s: %s of %s customers have a known city; %s customer keys are missing or repeated",
                day, coverage.n_matched, coverage.n_rows, violations)


def backfill(spark: SparkSession, tables_dir: str, root: str, again: tuple[_dt.date, ...] = ()) -> DataFrame:
    """Replay the refresh of every day on which an extract landed, and return all cubes.

    Each day sees, of both extracts, the newest snapshot of that day or before;
    days before the first snapshot of either have no cube.  Days published
    under ``root`` are not run again unless named in ``again``: a stopped
    backfill goes on where it was, and a day run again replaces only itself.
    """
    customers, transactions = (flow.snapshot_dates(read(spark, tables_dir)) for read in (flow.customer_extract, flow.transaction_extract))
    done = published.folders(spark, root)
    for day in sorted({*customers, *transactions}):
        sources = _newest_until(customers, day), _newest_until(transactions, day)
        if None not in sources and (day in again or f"cube/{day}" not in done):
            refresh_day(spark, tables_dir, root, day, *sources)
    cubes = [folder for name, folder in published.folders(spark, root).items() if name.startswith("cube/")]
    if not cubes:
        cube = rfv.rfv_cube(*flow.silver_rows(spark, tables_dir, _dt.date.min))
        return cube.select(F.lit(None).cast("date").alias("snapshot_date"), "*").limit(0)
    return spark.read.parquet(*cubes)
