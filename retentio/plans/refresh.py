"""The whole flow, raw snapshots to gold cube, as one restartable run.

Every stage reads the previous stage's written output and replaces its own
output for the snapshot date (dynamic partition overwrite or a full-table
replace), never appending; a run stopped anywhere and started again therefore
leaves the same tables as an uninterrupted run.  Writing each stage also cuts
the lineage, so a lost executor only recomputes from the last written stage.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from retentio.operators import cleaning, matching, quality, reports, rfv, silver
from retentio.plans import flow
from retentio.session import new_run_dir
from retentio.sources import sinks
from retentio.sources.published import publish

log = logging.getLogger(__name__)


def _customer_branch(spark: SparkSession, tables_dir: str, out_root: str, day: _dt.date | None) -> DataFrame:
    """Validated customers of the newest snapshot (typed Parquet for the next
    stage, CSV for people), then standardised cities, the mapping audit and the
    share of customers whose city matched."""
    day = day or cleaning.newest_snapshot_date(flow.customer_extract(spark, tables_dir))
    v_cust = sinks.write_parquet_by_date(
        flow.validated_customers(spark, tables_dir, day), f"{out_root}/validated/clientes", date=day)
    sinks.write_csv_snapshot(v_cust, f"{out_root}/validated_csv/clientes")
    standardized = matching.standardize_cities(
        v_cust, flow.city_index(spark, tables_dir), materialize_to=new_run_dir(spark, "city_mapping"))
    f_cust = sinks.write_parquet_by_date(standardized, f"{out_root}/final/clientes", date=day)
    publish(out_root, {"city_mapping_audit": matching.mapping_audit(f_cust), "city_match_coverage": matching.match_coverage(f_cust)})
    return f_cust


def _transaction_branch(spark: SparkSession, tables_dir: str, out_root: str, day: _dt.date | None) -> DataFrame:
    """Validated transactions of the newest snapshot (the cleaned amount text
    rides along for exact cents), then standardised products.  The product
    mapping is stored first, so that joining it broadcasts a table of known
    size instead of shuffling all transactions by product."""
    day = day or cleaning.newest_snapshot_date(flow.transaction_extract(spark, tables_dir))
    v_tx = sinks.write_parquet_by_date(
        flow.validated_transactions(spark, tables_dir, day, keep_amount_text=True), f"{out_root}/validated/transacoes", date=day)
    sinks.write_csv_snapshot(v_tx.drop(cleaning.text_column("VALOR_TRANSACAO")), f"{out_root}/validated_csv/transacoes")
    standardized = matching.standardize_products(
        v_tx, matching.product_index(spark), materialize_to=new_run_dir(spark, "product_mapping"))
    return sinks.write_parquet_by_date(standardized, f"{out_root}/final/transacoes", date=day)


def refresh_raw_to_gold(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    reference_date: _dt.date = rfv.REFERENCE_DATE,
    customer_day: _dt.date | None = None,
    transaction_day: _dt.date | None = None,
) -> DataFrame:
    """Run validate → standardise → silver → gold → checks and return the
    stored gold cube.  Both extracts are read at their newest snapshot unless its
    date is given.  Silver and gold tables are published under ``out_root``.  The customer and transaction branches are independent
    until the silver stage and run from two driver threads at once."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(_customer_branch, spark, tables_dir, out_root, customer_day)
        transactions = pool.submit(_transaction_branch, spark, tables_dir, out_root, transaction_day)
        f_cust, f_tx = customers.result(), transactions.result()

    # Silver: transactions replaced in full; customers only when the key holds.
    s_tx = publish(out_root, {"silver_transacoes": silver.silver_transactions(f_tx)})["silver_transacoes"]
    s_cust = silver.silver_customers(f_cust)
    try:
        s_cust = silver.publish_customers(s_cust, out_root, "silver_clientes")
    except silver.PrimaryKeyViolation as err:
        log.warning("%s; the previous silver customer table is kept", err)

    # Gold cube and its checks.
    cube = publish(out_root, {"gold_cubo_clientes": rfv.rfv_cube(s_cust, s_tx, reference_date)})["gold_cubo_clientes"]
    wide = reports.customer_volume_pivot(s_cust, s_tx)
    publish(out_root, {"gold_sanity_checks": quality.gold_sanity_checks(cube, wide, s_cust, s_tx)})
    return cube
