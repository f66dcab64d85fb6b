"""Business reports over the silver tables and the gold cube: wide volumes,
product engagement, reactivation lists, playbook actions, summaries by city,
tier, store and month, product adoption, snapshot comparisons and
approximate statistics.

Every report is a grouped aggregate or a join on the customer id; the only
ordered outputs are explicit top-k lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators import rfv

RECARGA = "Recarga Digital"
PRE_PAGO = "Vale Pre Pago"


def customer_volume_pivot(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per silver customer row with total, digital top-up and
    prepaid-voucher volumes of its positive transactions (0.00 when none)."""
    per_id = (
        rfv.positive_amounts(transactions)
        .where(F.col("ID_PESSOA").isNotNull())
        .groupBy("ID_PESSOA")
        .agg(
            F.sum("VALOR_TRANSACAO").alias("t"),
            F.sum(F.when(F.col("PRODUTO_PADRONIZADO") == RECARGA, F.col("VALOR_TRANSACAO"))).alias("r"),
            F.sum(F.when(F.col("PRODUTO_PADRONIZADO") == PRE_PAGO, F.col("VALOR_TRANSACAO"))).alias("p"),
        )
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return (
        customers.select("ID_PESSOA", F.col("CIDADE_PADRONIZADA").alias("CIDADE"), "NIVEL_CLIENTE")
        .join(per_id, "ID_PESSOA", "left")
        .select(
            "ID_PESSOA", "CIDADE", "NIVEL_CLIENTE",
            F.coalesce(F.col("t").cast("decimal(18,2)"), zero).alias("VOLUME_TOTAL"),
            F.coalesce(F.col("r").cast("decimal(18,2)"), zero).alias("VOLUME_RECARGA"),
            F.coalesce(F.col("p").cast("decimal(18,2)"), zero).alias("VOLUME_PRE_PAGO"),
        )
    )


def product_engagement(cube: DataFrame) -> DataFrame:
    """Per (product, product segment): cube rows, distinct customers, value
    and mean product and overall scores."""
    return cube.groupBy("PRODUTO", "cluster_rfv_prod").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ID_PESSOA").alias("n_customers"),
        F.sum("valor_total_prod").cast("decimal(28,2)").alias("valor_total"),
        F.avg("rfv_score_prod").cast("double").alias("avg_rfv_score_prod"),
        F.avg("rfv_score_total").cast("double").alias("avg_rfv_score_total"),
    )


def reactivation_priority(
    segments: DataFrame,
    lapsing: Sequence[str] = ("Em risco", "Adormecidos"),
    k: int = 100,
) -> DataFrame:
    """Top ``k`` lapsing customers by overall value (desc), recency (asc,
    NULL last) and id."""
    cols = ["ID_PESSOA", "cluster_rfv_total", "valor_total_geral", "recencia_dias_total",
            "frequencia_total", "rfv_score_total"]
    distinct = (
        segments.where(F.col("ID_PESSOA").isNotNull() & F.col("cluster_rfv_total").isin(*lapsing))
        .select(*cols)
        .dropDuplicates(["ID_PESSOA"])
    )
    order = [F.desc("valor_total_geral"), F.asc_nulls_last("recencia_dias_total"), F.asc("ID_PESSOA")]
    top = distinct.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols
    )


def segment_actions(segments: DataFrame, playbook: DataFrame) -> DataFrame:
    """Each customer row with every playbook action of its overall segment
    (NULL action when the playbook has none).  The playbook is a small
    curated table; the planner broadcasts it on its file size."""
    book = playbook.select(F.col("segment").alias("_seg"), "action", "channel")
    joined = segments.join(book, segments["cluster_rfv_total"] == book["_seg"], "left")
    return joined.select("ID_PESSOA", "cluster_rfv_total", "rfv_score_total", "action", "channel")


def customer_overall(customers: DataFrame, transactions: DataFrame, reference_date=rfv.REFERENCE_DATE,
                     bands=rfv.DEFAULT_BANDS) -> DataFrame:
    """Customer rows with their overall metrics, scores and segment (no
    purchases: frequency 0, value 0.00, segment of score 3)."""
    totals = rfv.metrics_total(transactions).where(F.col("ID_PESSOA").isNotNull())
    return customers.join(totals, "ID_PESSOA", "left").select(
        *customers.columns, *rfv.total_score_columns(reference_date, bands)
    )


def city_segment_summary(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers, value and mean overall score per standardised city and
    overall segment."""
    rows = customer_overall(customers, transactions)
    return rows.groupBy(F.col("CIDADE_PADRONIZADA").alias("CIDADE"), "cluster_rfv_total").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("valor_total_geral").cast("decimal(28,2)").alias("valor_total"),
        F.avg("rfv_score_total").cast("double").alias("avg_rfv_score"),
    )


def tier_segment_summary(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers, value and mean recency per tier and overall segment."""
    rows = customer_overall(customers, transactions)
    return rows.groupBy("NIVEL_CLIENTE", "cluster_rfv_total").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("valor_total_geral").cast("decimal(28,2)").alias("valor_total"),
        F.avg("recencia_dias_total").cast("double").alias("avg_recencia"),
    )


def cross_product_adoption(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per known customer id buying a canonical product: first dated purchase
    of each product and the adoption path."""
    ids = customers.select("ID_PESSOA").where(F.col("ID_PESSOA").isNotNull()).distinct()
    firsts = (
        rfv.positive_amounts(transactions)
        .where(F.col("PRODUTO_PADRONIZADO").isin(PRE_PAGO, RECARGA) & F.col("ID_PESSOA").isNotNull())
        .groupBy("ID_PESSOA")
        .agg(
            F.min(F.when(F.col("PRODUTO_PADRONIZADO") == PRE_PAGO, F.col("DATA"))).alias("first_vale"),
            F.min(F.when(F.col("PRODUTO_PADRONIZADO") == RECARGA, F.col("DATA"))).alias("first_recarga"),
            F.max(F.col("PRODUTO_PADRONIZADO") == PRE_PAGO).alias("has_vale"),
            F.max(F.col("PRODUTO_PADRONIZADO") == RECARGA).alias("has_recarga"),
        )
        .join(ids, "ID_PESSOA", "left_semi")
    )
    status = (
        F.when(~F.col("has_recarga"), F.lit("vale_only"))
        .when(~F.col("has_vale"), F.lit("recarga_only"))
        .when(F.col("first_vale").isNull() | F.col("first_recarga").isNull(), F.lit("undated"))
        .when(F.col("first_recarga") > F.col("first_vale"), F.lit("migrated"))
        .when(F.col("first_recarga") < F.col("first_vale"), F.lit("recarga_first"))
        .otherwise(F.lit("same_day"))
    )
    return firsts.select("ID_PESSOA", "first_vale", "first_recarga", status.alias("status"))


def store_product_summary(transactions: DataFrame) -> DataFrame:
    """Purchases, value and distinct buyers per store text and product."""
    return (
        rfv.positive_amounts(transactions)
        .groupBy("NUM_LOJA", F.col("PRODUTO_PADRONIZADO").alias("PRODUTO"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("VALOR_TRANSACAO").cast("decimal(28,2)").alias("valor_total"),
            F.count_distinct("ID_PESSOA").alias("n_buyers"),
        )
    )


def monthly_product_trend(transactions: DataFrame) -> DataFrame:
    """Monthly purchases, value and distinct buyers per canonical product."""
    return (
        rfv.positive_amounts(transactions)
        .where(F.col("DATA").isNotNull() & F.col("PRODUTO_PADRONIZADO").isin(PRE_PAGO, RECARGA))
        .groupBy(F.trunc("DATA", "month").alias("month"), F.col("PRODUTO_PADRONIZADO").alias("PRODUTO"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("VALOR_TRANSACAO").cast("decimal(28,2)").alias("valor_total"),
            F.count_distinct("ID_PESSOA").alias("n_buyers"),
        )
    )


def approx_distinct_buyers_by_product(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product (relative
    standard deviation ``rsd``), in one pass with mergeable sketches."""
    return (
        rfv.positive_amounts(transactions)
        .groupBy(F.col("PRODUTO_PADRONIZADO").alias("PRODUTO"))
        .agg(F.approx_count_distinct("ID_PESSOA", rsd).cast("double").alias("approx_buyers"))
    )


def approx_value_quantiles(
    totals: DataFrame,
    probabilities: Sequence[float] = (0.2, 0.4, 0.6, 0.8, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, rank error at most
    1/``accuracy`` of the count) of the customers' overall value."""
    probs = list(probabilities)
    agg = (
        totals.where(F.col("ID_PESSOA").isNotNull())
        .agg(F.percentile_approx("val_all", probs, accuracy).alias("q"))
    )
    return agg.select(
        F.posexplode(F.when(F.col("q").isNotNull(), F.col("q")).otherwise(F.array_repeat(F.lit(None).cast("decimal(18,2)"), len(probs)))).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("decimal(18,2)").alias("value"),
    )


def segment_transitions(old_segments: DataFrame, new_segments: DataFrame) -> DataFrame:
    """Customers by (old segment, new segment) over ids present in both
    snapshots; inputs are (ID_PESSOA, cluster_rfv_total) rows."""
    def per_id(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("ID_PESSOA").isNotNull())
            .groupBy("ID_PESSOA")
            .agg(F.first("cluster_rfv_total").alias(name))
        )
    both = per_id(old_segments, "old_segment").join(per_id(new_segments, "new_segment"), "ID_PESSOA", "inner")
    return both.groupBy("old_segment", "new_segment").agg(F.count(F.lit(1)).alias("n_customers"))


def snapshot_changes(old_customers: DataFrame, new_customers: DataFrame) -> DataFrame:
    """Per id on exactly one row in each snapshot where it occurs: new,
    missing, changed (tier or standardised city) or same."""
    def single(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.where(F.col("ID_PESSOA").isNotNull())
            .groupBy("ID_PESSOA")
            .agg(
                F.count(F.lit(1)).alias(f"n_{tag}"),
                F.first("NIVEL_CLIENTE").alias(f"{tag}_nivel"),
                F.first("CIDADE_PADRONIZADA").alias(f"{tag}_cidade"),
            )
        )
    joined = single(old_customers, "old").join(single(new_customers, "new"), "ID_PESSOA", "full_outer")
    ok = (F.col("n_old").isNull() | (F.col("n_old") == 1)) & (F.col("n_new").isNull() | (F.col("n_new") == 1))
    change = (
        F.when(F.col("n_old").isNull(), F.lit("new"))
        .when(F.col("n_new").isNull(), F.lit("missing"))
        .when(
            ~F.col("old_nivel").eqNullSafe(F.col("new_nivel"))
            | ~F.col("old_cidade").eqNullSafe(F.col("new_cidade")),
            F.lit("changed"),
        )
        .otherwise(F.lit("same"))
    )
    return joined.where(ok).select("ID_PESSOA", change.alias("change"), "old_nivel", "new_nivel")


def store_segment_mix(segments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Buying customers and their purchase value per store and overall
    segment.  ``segments`` holds (ID_PESSOA, cluster_rfv_total) per customer
    row; purchases are first summed per (store, customer) with partial
    aggregation, then joined to one segment per known id."""
    per_buyer = (
        rfv.positive_amounts(transactions)
        .where(F.col("ID_PESSOA").isNotNull())
        .groupBy("NUM_LOJA", "ID_PESSOA")
        .agg(F.sum("VALOR_TRANSACAO").alias("v"))
    )
    segment_of = (
        segments.where(F.col("ID_PESSOA").isNotNull())
        .groupBy("ID_PESSOA")
        .agg(F.first("cluster_rfv_total").alias("cluster_rfv_total"))
    )
    return (
        per_buyer.join(segment_of, "ID_PESSOA", "inner")
        .groupBy("NUM_LOJA", "cluster_rfv_total")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("v").cast("decimal(28,2)").alias("valor_total"),
        )
    )


def reactivation_outcome(
    old_segments: DataFrame,
    new_transactions: DataFrame,
    since,
    lapsing: Sequence[str] = ("Em risco", "Adormecidos"),
) -> DataFrame:
    """Of the customers in a lapsing segment of an older snapshot, how many
    made a positive purchase dated after ``since`` (the older snapshot's
    date) according to a newer snapshot, per old segment."""
    lapsed = (
        old_segments.where(F.col("ID_PESSOA").isNotNull() & F.col("cluster_rfv_total").isin(*lapsing))
        .groupBy("ID_PESSOA")
        .agg(F.first("cluster_rfv_total").alias("segment"))
    )
    came_back = (
        rfv.positive_amounts(new_transactions)
        .where(F.col("ID_PESSOA").isNotNull() & (F.col("DATA") > F.lit(since)))
        .select("ID_PESSOA")
        .distinct()
        .withColumn("back", F.lit(True))
    )
    return (
        lapsed.join(came_back, "ID_PESSOA", "left")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count_if(F.col("back")).alias("n_reactivated"),
        )
        .withColumn("reactivated_pct", F.lit(100.0) * F.col("n_reactivated") / F.col("n_customers"))
    )


def rfv_score_grid(segments: DataFrame) -> DataFrame:
    """Customer rows and overall value per (R, F, V) score combination with
    the segment it falls in: the grid used to review the band edges."""
    return segments.groupBy(
        "r_score_total", "f_score_total", "v_score_total", "rfv_score_total", "cluster_rfv_total"
    ).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("valor_total_geral").cast("decimal(28,2)").alias("valor_total"),
    )
