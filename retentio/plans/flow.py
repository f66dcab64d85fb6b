"""The retention flow as composable stages over a folder of input tables.

Stages, newest snapshot first::

    customer_extract ─ validate ─ standardise cities ─ silver customers ─┐
    transaction_extract ─ validate ─ standardise products ─ silver tx ───┴─ gold cube ─ checks

Each function takes the session and the folder holding the input tables
(``<tables_dir>/<name>.parquet``) and returns a lazy DataFrame; nothing is
collected to the Spark driver except single scalars (the newest snapshot
date, a run number) and bounded check results.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import cleaning, matching, rfv, silver
from retentio.session import new_run_dir
from retentio.sources import tables

def customer_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.CUSTOMER_EXTRACT)


def transaction_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.TRANSACTION_EXTRACT)


def city_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.read_table(spark, tables_dir, tables.CITY_CANON)
    return matching.canonical_index(matching.canonical_dimension_scan(lines))


def snapshot_of(df: DataFrame, snapshot: _dt.date | None) -> DataFrame:
    """The rows of one snapshot date, or of the newest when ``None``.

    The planner knows their date as a constant, so writing them by date sorts nothing."""
    if snapshot is None:
        snapshot = cleaning.newest_snapshot_date(df)
    return df.where(F.col("ingest_date") == F.lit(snapshot)).withColumn("ingest_date", F.lit(snapshot))


def validated_customers(spark: SparkSession, tables_dir: str, snapshot: _dt.date | None = None) -> DataFrame:
    return cleaning.clean_snapshot(snapshot_of(customer_extract(spark, tables_dir), snapshot), cleaning.CUSTOMER_SPEC)


def validated_transactions(spark: SparkSession, tables_dir: str, snapshot: _dt.date | None = None,
                           keep_amount_text: bool = False) -> DataFrame:
    keep = ("VALOR_TRANSACAO",) if keep_amount_text else ()
    return cleaning.clean_snapshot(
        snapshot_of(transaction_extract(spark, tables_dir), snapshot), cleaning.TRANSACTION_SPEC, keep
    )


def standardized_customers(spark: SparkSession, tables_dir: str, snapshot: _dt.date | None = None) -> DataFrame:
    """Validated customers with standardised cities; the city mapping is
    built from a one-column scan and materialised under the work folder."""
    extract = customer_extract(spark, tables_dir)
    snapshot = snapshot or cleaning.newest_snapshot_date(extract)
    return matching.standardize_cities(
        validated_customers(spark, tables_dir, snapshot),
        city_index(spark, tables_dir),
        values=cleaning.cleaned_values(snapshot_of(extract, snapshot), "CIDADE"),
        materialize_to=new_run_dir(spark, "city_mapping"),
    )


def standardized_transactions(spark: SparkSession, tables_dir: str, snapshot: _dt.date | None = None,
                              keep_amount_text: bool = False) -> DataFrame:
    """Validated transactions with standardised products; the product
    mapping is built from a one-column scan and materialised."""
    extract = transaction_extract(spark, tables_dir)
    snapshot = snapshot or cleaning.newest_snapshot_date(extract)
    return matching.standardize_products(
        validated_transactions(spark, tables_dir, snapshot, keep_amount_text),
        matching.product_index(spark),
        values=cleaning.cleaned_values(snapshot_of(extract, snapshot), "PRODUTO"),
        materialize_to=new_run_dir(spark, "product_mapping"),
    )


def silver_customer_rows(spark: SparkSession, tables_dir: str, snapshot: _dt.date | None = None,
                         cities: bool = True) -> DataFrame:
    """Silver customer rows.  With ``cities=False`` the three city-match
    columns are NULL and no matching runs (for jobs that only use ids,
    tiers and dates)."""
    if cities:
        return silver.silver_customers(standardized_customers(spark, tables_dir, snapshot))
    rows = validated_customers(spark, tables_dir, snapshot).select(
        "*",
        F.lit(None).cast("string").alias("CIDADE_PADRONIZADA"),
        F.lit(None).cast("string").alias("CITY_MATCH_KEY"),
        F.lit(None).cast("double").alias("CITY_MATCH_SCORE"),
    )
    return silver.silver_customers(rows)


def silver_transaction_rows(spark: SparkSession, tables_dir: str, snapshot: _dt.date | None = None,
                            products: bool = True) -> DataFrame:
    """Silver transaction rows.  With ``products=False`` the standardised
    product is NULL and no matching runs (for jobs that only use ids, dates
    and amounts)."""
    if products:
        return silver.silver_transactions(standardized_transactions(spark, tables_dir, snapshot, keep_amount_text=True))
    rows = validated_transactions(spark, tables_dir, snapshot, keep_amount_text=True)
    return silver.silver_transactions(rows.withColumn("PRODUTO_PADRONIZADO", F.lit(None).cast("string")))


def silver_rows(spark: SparkSession, tables_dir: str, snapshot: _dt.date | None = None,
                cities: bool = True, products: bool = True) -> tuple[DataFrame, DataFrame]:
    """Silver customer and transaction rows.  Their preparation (snapshot
    date, label mapping) consists of independent Spark jobs, so the two
    sides are prepared from two driver threads at once."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(silver_customer_rows, spark, tables_dir, snapshot, cities)
        transactions = pool.submit(silver_transaction_rows, spark, tables_dir, snapshot, products)
        return customers.result(), transactions.result()


def gold_cube(spark: SparkSession, tables_dir: str, reference_date: _dt.date = rfv.REFERENCE_DATE) -> DataFrame:
    customers, transactions = silver_rows(spark, tables_dir)
    return rfv.rfv_cube(customers, transactions, reference_date)


def snapshot_dates(df: DataFrame) -> list[_dt.date]:
    """The distinct snapshot dates of an extract, ascending (a tiny result)."""
    return sorted(r[0] for r in df.select("ingest_date").distinct().collect())
