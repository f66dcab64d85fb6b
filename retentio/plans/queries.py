"""Named jobs of the retention flow, each ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the input tables as
``<name>.parquet``.  Jobs that must leave files behind (landings, manifests,
CSV snapshots, silver and gold tables) write them to a fresh run folder under
the session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions import parse, text
from retentio.operators import cleaning, matching, merge, quarantine, reports, retention, rfv, silver, variants
from retentio.plans import backfill, flow, raw_files, refresh
from retentio.session import new_run_dir, tables_root
from retentio.sources import history, sinks, tables
from retentio.sources.published import publish
from retentio.streaming import transactions as st

log = logging.getLogger(__name__)


def _landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.LANDING_FILES)


# ---------------------------------------------------------------------------
# Cleaning of the raw extracts
# ---------------------------------------------------------------------------


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer extract with every text column trimmed (Unicode-aware)."""
    return cleaning.trim_strings(flow.customer_extract(spark, tables_dir))


def blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer extract with blank and null-token cells turned into NULL."""
    return cleaning.blank_to_null(flow.customer_extract(spark, tables_dir))


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer extract without rows whose data cells are all missing."""
    return cleaning.drop_empty_rows(flow.customer_extract(spark, tables_dir))


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transaction date text beside its parsed timestamp."""
    df = flow.transaction_extract(spark, tables_dir)
    return df.select("data", parse.parse_timestamp(text.clean_text(F.col("data"))).alias("DATA"))


def coerce_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transaction amount text beside its double and cents values."""
    df = flow.transaction_extract(spark, tables_dir)
    cleaned = text.clean_text(F.col("valor_transacao"))
    return df.select(
        "valor_transacao",
        parse.parse_double(cleaned).alias("VALOR"),
        parse.parse_cents(cleaned).alias("VALOR_CENTS"),
    )


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest transaction snapshot; fails with no snapshot."""
    return cleaning.latest_snapshot(flow.transaction_extract(spark, tables_dir))


def validate_customer_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest customer snapshot cleaned and typed, also written as headed
    UTF-8 CSV under its ingest date."""
    validated = flow.validated_customers(spark, tables_dir)
    sinks.write_csv_snapshot(validated, new_run_dir(spark, "validated_customers"))
    return validated


def validate_transaction_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest transaction snapshot cleaned and typed, also written as headed
    UTF-8 CSV under its ingest date."""
    validated = flow.validated_transactions(spark, tables_dir)
    sinks.write_csv_snapshot(validated, new_run_dir(spark, "validated_transactions"))
    return validated


def csv_snapshot_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated transactions written as CSV partitioned by ingest date and
    read back as text."""
    validated = flow.validated_transactions(spark, tables_dir)
    path = new_run_dir(spark, "csv_snapshot")
    sinks.write_csv_snapshot(validated, path)
    return sinks.read_csv_snapshot(spark, path, [c for c in validated.columns if c != "INGEST_DATE"])


# ---------------------------------------------------------------------------
# Landed files
# ---------------------------------------------------------------------------


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` stored at ``path`` and read back, so that files are parsed once for all uses."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------
# Matching
# ---------------------------------------------------------------------------

def canonical_dimension_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical city labels in file order."""
    return matching.canonical_dimension_scan(tables.read_table(spark, tables_dir, tables.CITY_CANON))


def canonical_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical city labels keyed for matching."""
    return flow.city_index(spark, tables_dir)


def match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match key of every distinct raw city text."""
    cities = flow.customer_extract(spark, tables_dir).select("cidade").distinct()
    return cities.select("cidade", text.match_key(F.col("cidade")).alias("key"))


def display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display form of every distinct raw city text."""
    cities = flow.customer_extract(spark, tables_dir).select("cidade").distinct()
    return cities.select("cidade", text.display_label(F.col("cidade")).alias("label"))


def infer_canonical_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent title-cased city spellings."""
    return matching.infer_canonical_topk("CIDADE", flow.validated_customers(spark, tables_dir), 5)


def _city_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match keys of the distinct validated cities (keys are computed per
    distinct value, not per row)."""
    v = flow.validated_customers(spark, tables_dir)
    cities = v.select("CIDADE").where(F.col("CIDADE").isNotNull()).distinct()
    return cities.select(text.match_key(F.col("CIDADE")).alias("q"))


def fuzzy_candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct city key scored against every canonical key."""
    scores = matching.candidate_scores(_city_keys(spark, tables_dir), flow.city_index(spark, tables_dir))
    return (
        matching.non_empty_keys(scores)
        .dropDuplicates(["q", "canon_key"])
        .select("q", "canon_key", "position", "score")
    )


def fuzzy_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best canonical city per distinct city key, accepted at 80."""
    scores = matching.candidate_scores(_city_keys(spark, tables_dir), flow.city_index(spark, tables_dir))
    return matching.best_match(matching.non_empty_keys(scores))


def standardize_customer_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated customers with standardised city, key and score; writes the
    final table, the mapping audit and reports the coverage."""
    std = flow.standardized_customers(spark, tables_dir)
    root = new_run_dir(spark, "standardized_customers")
    written = sinks.write_parquet_by_date(std, f"{root}/final")
    matching.mapping_audit(written).write.parquet(f"{root}/mapping_audit")
    matching.match_coverage(written).write.parquet(f"{root}/match_coverage")
    return written


def standardize_transaction_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated transactions with standardised product; writes the final
    table and reports the distinct labels."""
    std = flow.standardized_transactions(spark, tables_dir)
    root = new_run_dir(spark, "standardized_transactions")
    written = sinks.write_parquet_by_date(std, f"{root}/final")
    matching.distinct_labels(written).write.mode("overwrite").parquet(f"{root}/distinct_labels")
    return written


def mapping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw city → label, key and score, for review."""
    return matching.mapping_audit(flow.standardized_customers(spark, tables_dir))


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customer rows whose city matched at 80 or more."""
    return matching.match_coverage(flow.standardized_customers(spark, tables_dir))


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct standardised product labels with row counts."""
    return matching.distinct_labels(flow.standardized_transactions(spark, tables_dir))


def city_match_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched raw city spellings by use, with their best candidate."""
    return matching.city_match_review_queue(
        flow.standardized_customers(spark, tables_dir), flow.city_index(spark, tables_dir)
    )


def city_variant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of similar city keys with the customer rows that use each key,
    from which to choose the labels of a canonical list."""
    root = new_run_dir(spark, "city_variants")
    spellings = flow.validated_customers(spark, tables_dir).where("CIDADE is not null").groupBy("CIDADE").agg(F.count(F.lit(1)).alias("n"))
    # Written before empty keys are dropped: keys are computed per spelling, not per row.
    keyed = _written(spellings.select(text.match_key(F.col("CIDADE")).alias("key"), "n"), f"{root}/spellings")
    keys = _written(keyed.where("key <> ''").groupBy("key").agg(F.sum("n").alias("n_rows")), f"{root}/keys")
    return variants.variant_clusters(keys, root + "/clusters").select("key", "cluster_key", "cluster_size", "n_rows")


# ---------------------------------------------------------------------------
# Silver, gold and checks
# ---------------------------------------------------------------------------

def load_silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed silver customers; the stored table is replaced only when the
    primary key holds (a failure is reported and the rows still returned)."""
    rows = flow.silver_customer_rows(spark, tables_dir)
    try:
        return silver.publish_customers(rows, tables_root(spark), "silver_clientes")
    except silver.PrimaryKeyViolation as err:
        log.warning("%s; the silver customer table was not replaced", err)
        return rows


def load_silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed silver transactions, replacing the stored table."""
    return publish(tables_root(spark), {"silver_transacoes": flow.silver_transaction_rows(spark, tables_dir)})["silver_transacoes"]


def load_silver_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only valid customers and transactions into the silver tables and set
    all other rows aside with their reasons; returns how many, by id and reason."""
    # Both sides are used several times: type the rows once.
    root = new_run_dir(spark, "quarantine")
    customers, transactions = flow.silver_rows(spark, tables_dir)
    good, bad = quarantine.split_customers(_written(customers, f"{root}/customers"))
    good = _written(good, f"{root}/accepted_customers")
    good_rows, bad_rows = quarantine.split_transactions(_written(transactions, f"{root}/transactions"), good)
    stored = publish(tables_root(spark), {
        "silver_clientes": good, "silver_transacoes": good_rows, "rejected_clientes": bad, "rejected_transacoes": bad_rows})
    return quarantine.rejection_counts(clientes=stored["rejected_clientes"], transacoes=stored["rejected_transacoes"])


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customer ids that are NULL or repeated."""
    return silver.primary_key_violations(flow.silver_customer_rows(spark, tables_dir, cities=False)).select("ID_PESSOA", "n")


def rfv_metrics_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last date, count and amount per id and product (positive amounts)."""
    return rfv.metrics_by_product(flow.silver_transaction_rows(spark, tables_dir))


def rfv_metrics_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last date, count and amount per id (positive amounts)."""
    return rfv.metrics_total(flow.silver_transaction_rows(spark, tables_dir, products=False))


def customer_rfv_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall RFV scores and segment per customer row."""
    return rfv.customer_segments(*flow.silver_rows(spark, tables_dir, cities=False, products=False))


def product_rfv_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFV scores and segment per customer row and product."""
    return rfv.product_segments(*flow.silver_rows(spark, tables_dir, cities=False))


# Parameters of the custom-band segmentation job.
CUSTOM_REFERENCE_DATE = _dt.date(2024, 1, 15)
CUSTOM_BANDS = rfv.Bands(recency=(15, 45, 90, 180), frequency=(20, 12, 6, 2), value=(10000, 5000, 2000, 500))


def rfv_segments_custom_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall RFV segmentation with a custom reference date and bands."""
    return rfv.customer_segments(
        flow.silver_customer_rows(spark, tables_dir, cities=False),
        flow.silver_transaction_rows(spark, tables_dir, products=False),
        CUSTOM_REFERENCE_DATE, CUSTOM_BANDS,
    )


def build_gold_rfv_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold customer × product RFV cube, stored in full and read back."""
    return publish(tables_root(spark), {"gold_cubo_clientes": flow.gold_cube(spark, tables_dir)})["gold_cubo_clientes"]


def _gold_inputs(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Silver customers, silver transactions and the cube, materialised once
    under ``root`` so later checks reuse them instead of recomputing."""
    customers, transactions = flow.silver_rows(spark, tables_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:
        cust = pool.submit(_written, customers, f"{root}/silver_customers")
        tx = pool.submit(_written, transactions, f"{root}/silver_transactions")
        cust, tx = cust.result(), tx.result()
    return cust, tx, _written(rfv.rfv_cube(cust, tx), f"{root}/gold_cube")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cube (id, product) pairs on more than one row."""
    return silver.duplicate_keys(flow.gold_cube(spark, tables_dir), ["ID_PESSOA", "PRODUTO"])


def customer_volume_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide per-customer volumes: total, digital top-up and prepaid voucher."""
    return reports.customer_volume_pivot(*flow.silver_rows(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def product_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, value and mean scores per product and product segment."""
    return reports.product_engagement(flow.gold_cube(spark, tables_dir))


def reactivation_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 at-risk and dormant customers by value, then recency."""
    return reports.reactivation_priority(customer_rfv_segments(spark, tables_dir))


def segment_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playbook actions of each customer's overall segment."""
    playbook = tables.read_table(spark, tables_dir, tables.SEGMENT_PLAYBOOK)
    return reports.segment_actions(customer_rfv_segments(spark, tables_dir), playbook)


def city_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, value and mean score per standardised city and segment."""
    return reports.city_segment_summary(*flow.silver_rows(spark, tables_dir, products=False))


def tier_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, value and mean recency per tier and segment."""
    return reports.tier_segment_summary(
        flow.silver_customer_rows(spark, tables_dir, cities=False),
        flow.silver_transaction_rows(spark, tables_dir, products=False),
    )


def cross_product_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First purchase of each canonical product and the adoption path per customer."""
    return reports.cross_product_adoption(*flow.silver_rows(spark, tables_dir, cities=False))


def store_product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, value and buyers per store text and product."""
    return reports.store_product_summary(flow.silver_transaction_rows(spark, tables_dir))


def monthly_product_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly purchases, value and buyers per canonical product."""
    return reports.monthly_product_trend(flow.silver_transaction_rows(spark, tables_dir))


def approx_distinct_buyers_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per product (HyperLogLog++, one pass)."""
    return reports.approx_distinct_buyers_by_product(flow.silver_transaction_rows(spark, tables_dir))


def approx_customer_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of customers' overall purchase value."""
    return reports.approx_value_quantiles(rfv.metrics_total(flow.silver_transaction_rows(spark, tables_dir, products=False)))


def _segments_of_snapshot(spark: SparkSession, tables_dir: str, day: _dt.date) -> DataFrame:
    cust = flow.silver_customer_rows(spark, tables_dir, day, cities=False)
    tx = flow.silver_transaction_rows(spark, tables_dir, day, products=False)
    return rfv.customer_segments(cust, tx).select("ID_PESSOA", "cluster_rfv_total")


def _two_snapshots(spark: SparkSession, tables_dir: str) -> tuple[_dt.date, _dt.date]:
    days = flow.snapshot_dates(flow.customer_extract(spark, tables_dir))
    if len(days) < 2:
        raise cleaning.NoSnapshotError("two customer snapshots are needed")
    return days[-2], days[-1]


def segment_transition_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by overall segment in the previous snapshot against the
    newest (both scored at the default reference date)."""
    old, new = _two_snapshots(spark, tables_dir)
    return reports.segment_transitions(
        _segments_of_snapshot(spark, tables_dir, old), _segments_of_snapshot(spark, tables_dir, new)
    )


def customer_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, missing, changed or same customers between the two snapshots."""
    old, new = _two_snapshots(spark, tables_dir)
    return reports.snapshot_changes(
        flow.silver_customer_rows(spark, tables_dir, old), flow.silver_customer_rows(spark, tables_dir, new)
    )


# ---------------------------------------------------------------------------
# Streaming, incremental merge and the full refresh
# ---------------------------------------------------------------------------

def _extract_stream(spark: SparkSession, tables_dir: str):
    return st.read_stream(spark, f"{tables_dir.rstrip('/')}/{tables.TRANSACTION_EXTRACT}.parquet")


def transaction_stream_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver transaction rows of every snapshot, loaded by a stream that is
    run, then restarted from its checkpoint."""
    root = new_run_dir(spark, "stream_silver")
    for _ in range(2):
        stream = _extract_stream(spark, tables_dir)
        st.stream_to_silver(stream, f"{root}/silver", f"{root}/checkpoint").awaitTermination()
    return st.read_silver_output(spark, f"{root}/silver")


STREAM_SNAPSHOT = _dt.date(2024, 2, 1)


def streaming_customer_rfv_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer running totals of one snapshot kept by a stateful stream,
    run, then restarted from its checkpoint."""
    root = new_run_dir(spark, "stream_metrics")
    for _ in range(2):
        stream = _extract_stream(spark, tables_dir)
        st.stream_customer_metrics(stream, STREAM_SNAPSHOT, f"{root}/totals", f"{root}/checkpoint").awaitTermination()
    return st.read_customer_metrics(spark, f"{root}/totals")


def silver_customers_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers of the older snapshot merged with the newer by id
    (the newer merged twice: the second merge changes nothing)."""
    old, new = _two_snapshots(spark, tables_dir)
    path = new_run_dir(spark, "silver_customers_merged")
    merge.merge_snapshot(spark, flow.silver_customer_rows(spark, tables_dir, old), path)
    for _ in range(2):
        merge.merge_snapshot(spark, flow.silver_customer_rows(spark, tables_dir, new), path)
    return merge.current_table(spark, path)


def refresh_raw_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow from the extracts to the stored gold cube."""
    return refresh.refresh_raw_to_gold(spark, tables_dir, new_run_dir(spark, "refresh"))


def refresh_gold_from_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow from the raw files of the newest day to the stored gold cube."""
    files, cities = (tables.read_table(spark, tables_dir, name) for name in (tables.EXTRACT_FILES, tables.CITY_CANON))
    return raw_files.refresh_from_files(spark, files, cities, new_run_dir(spark, "refresh_from_files"))


def backfill_gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold cube of every day on which an extract landed, as it was then."""
    return backfill.backfill(spark, tables_dir, new_run_dir(spark, "gold_history"))


def store_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying customers and value per store and overall RFV segment, to aim
    store-level campaigns at the right segments."""
    segments = customer_rfv_segments(spark, tables_dir).select("ID_PESSOA", "cluster_rfv_total")
    return reports.store_segment_mix(segments, flow.silver_transaction_rows(spark, tables_dir, products=False))


def reactivation_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers lapsing in the previous snapshot who bought again
    after it, per lapsing segment, to measure reactivation campaigns."""
    old, new = _two_snapshots(spark, tables_dir)
    return reports.reactivation_outcome(
        _segments_of_snapshot(spark, tables_dir, old),
        flow.silver_transaction_rows(spark, tables_dir, new, products=False),
        old,
    )


def rfv_score_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and value per combination of overall R, F and V scores."""
    return reports.rfv_score_grid(customer_rfv_segments(spark, tables_dir))


def product_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who still buys a product, month by month after the first purchase of it."""
    return retention.product_retention_cohorts(flow.silver_transaction_rows(spark, tables_dir))


def migration_revenue_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending before and after the move from the voucher to the top-up, by month of the move."""
    return retention.migration_revenue(*flow.silver_rows(spark, tables_dir, cities=False))


def voucher_migration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon prepaid-voucher customers of each tier first buy the digital top-up."""
    return retention.migration_curve(*flow.silver_rows(spark, tables_dir, cities=False))


def transaction_copy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily full copies of the raw transactions, folded into one stored history."""
    extract, root = flow.transaction_extract(spark, tables_dir), new_run_dir(spark, "transaction_history")
    for day in flow.snapshot_dates(extract):
        history.fold_in(flow.snapshot_of(extract, day).drop("ingest_date"), day, root)
    return history.history(spark, root)


def monthly_segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's segment at each month start of the last two years, to see who lapses and who comes back."""
    last = rfv.REFERENCE_DATE
    return retention.monthly_segments(
        flow.silver_transaction_rows(spark, tables_dir, products=False), last.replace(year=last.year - 2), last)


# The outcome of the last 60 days is known on the reference date.
REPURCHASE_HORIZON = 60
REPURCHASE_CUTOFF = rfv.REFERENCE_DATE - _dt.timedelta(days=REPURCHASE_HORIZON)


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID_PESSOA and DATA of every purchase with a known id, date and positive amount.

    Typed rows are written before any are dropped: a filter on parsed values would
    parse every cell once more."""
    typed = flow.silver_transaction_rows(spark, tables_dir, products=False).select("ID_PESSOA", "DATA", "VALOR_TRANSACAO")
    written = _written(typed, new_run_dir(spark, "purchases"))
    return rfv.positive_amounts(written).where("ID_PESSOA is not null and DATA is not null").select("ID_PESSOA", "DATA")


def repurchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each customer was to buy again within 60 days, and who did.

    Stores, beside the result and its ranking quality, the scores of today for
    all customers, by which to reach them before they lapse."""
    purchases = _purchases(spark, tables_dir)
    tested = _written(retention.repurchase_propensity(purchases, REPURCHASE_CUTOFF, REPURCHASE_HORIZON), new_run_dir(spark, "repurchase"))
    quality_reached = retention.ranking_quality(tested)
    log.warning("repurchase scores rank customers with an area under the curve of %.3f", quality_reached)
    today = retention.RepurchaseModel(purchases, rfv.REFERENCE_DATE, REPURCHASE_HORIZON).score(
        retention.purchase_features(purchases, rfv.REFERENCE_DATE))
    publish(tables_root(spark), {
        "repurchase_scores": today.select("ID_PESSOA", "score", F.lit(rfv.REFERENCE_DATE).alias("as_of")),
        "repurchase_quality": spark.createDataFrame([(REPURCHASE_CUTOFF, quality_reached)], "cutoff date, area_under_curve double")})
    return tested
