"""Recency, frequency and value (RFV) metrics, scores, segments and the gold
customer × product cube.

Plan shape of the cube: the positive-amount transactions are scanned once and
aggregated per (customer, product) with map-side partial aggregation, so a hot
customer id (such as a generic walk-in account) collapses before the shuffle.
Customer totals are a window over those few aggregated rows (no second scan
of the fact table), and the customer table is then joined once on the id.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REFERENCE_DATE = _dt.date(2024, 2, 1)


@dataclass(frozen=True)
class Bands:
    """Band edges of the 1-5 scores.  Recency edges ascend (``<=``);
    frequency and value edges descend (``>=``).  Edge ``i`` gives score
    ``5 - i``; anything else scores 1."""

    recency: Sequence[int] = (30, 60, 120, 240)
    frequency: Sequence[int] = (10, 6, 3, 1)
    value: Sequence[float] = (1000, 500, 200, 50)


DEFAULT_BANDS = Bands()

# Segment names by the sum of the three scores (3 to 15).
SEGMENTS = (
    (13, 15, "Clientes VIP"),
    (10, 12, "Engajados"),
    (7, 9, "Em risco"),
    (4, 6, "Adormecidos"),
)
INACTIVE_SEGMENT = "Inativos"


def positive_amounts(transactions: DataFrame, amount: str = "VALOR_TRANSACAO") -> DataFrame:
    """Keep transactions with an amount above zero (zero, refunds and NULL
    amounts drop out)."""
    return transactions.where(F.col(amount) > 0)


def score_at_most(value: Column, edges: Sequence[float]) -> Column:
    """5 for ``value <= edges[0]``, 4 for ``<= edges[1]``... else 1 (NULL 1)."""
    expr = None
    for i, edge in enumerate(edges):
        cond = value <= F.lit(edge)
        expr = F.when(cond, F.lit(5 - i)) if expr is None else expr.when(cond, F.lit(5 - i))
    return expr.otherwise(F.lit(1)).cast("int")


def score_at_least(value: Column, edges: Sequence[float]) -> Column:
    """5 for ``value >= edges[0]``, 4 for ``>= edges[1]``... else 1."""
    expr = None
    for i, edge in enumerate(edges):
        cond = value >= F.lit(edge)
        expr = F.when(cond, F.lit(5 - i)) if expr is None else expr.when(cond, F.lit(5 - i))
    return expr.otherwise(F.lit(1)).cast("int")


def segment_name(score: Column) -> Column:
    expr = None
    for lo, hi, name in SEGMENTS:
        cond = score.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(INACTIVE_SEGMENT))


def metrics_by_product(
    transactions: DataFrame,
    key: str = "ID_PESSOA",
    product: str = "PRODUTO_PADRONIZADO",
) -> DataFrame:
    """Last date, count and amount per (id, product) over positive amounts.
    NULL ids and products are their own groups; repeats count each time."""
    return (
        positive_amounts(transactions)
        .groupBy(F.col(key).alias("ID_PESSOA"), F.col(product).alias("PRODUTO"))
        .agg(
            F.max("DATA").alias("last_date_prod"),
            F.count(F.lit(1)).alias("freq_prod"),
            F.sum("VALOR_TRANSACAO").cast("decimal(18,2)").alias("val_prod"),
        )
    )


def metrics_total(transactions: DataFrame, key: str = "ID_PESSOA") -> DataFrame:
    """Last date, count and amount per id over positive amounts."""
    return (
        positive_amounts(transactions)
        .groupBy(F.col(key).alias("ID_PESSOA"))
        .agg(
            F.max("DATA").alias("last_date_all"),
            F.count(F.lit(1)).alias("freq_all"),
            F.sum("VALOR_TRANSACAO").cast("decimal(18,2)").alias("val_all"),
        )
    )


def with_totals(by_product: DataFrame) -> DataFrame:
    """Add the customer totals to each (id, product) row with a window over
    the aggregated rows (max of maxima, sums of counts and sums)."""
    w = Window.partitionBy("ID_PESSOA")
    return by_product.select(
        "*",
        F.max("last_date_prod").over(w).alias("last_date_all"),
        F.sum("freq_prod").over(w).alias("freq_all"),
        F.sum("val_prod").over(w).cast("decimal(18,2)").alias("val_all"),
    )


def _scored(
    last_date: Column,
    freq: Column,
    value: Column,
    suffix: str,
    names: tuple[str, str, str],
    reference_date: _dt.date,
    bands: Bands,
) -> list[Column]:
    recency = F.datediff(F.lit(reference_date), last_date).cast("int")
    frequency = F.coalesce(freq, F.lit(0)).cast("bigint")
    amount = F.coalesce(value, F.lit(0)).cast("decimal(18,2)")
    r = score_at_most(recency, bands.recency)
    f = score_at_least(frequency, bands.frequency)
    v = score_at_least(amount, bands.value)
    total = (r + f + v).cast("int")
    return [
        recency.alias(names[0]),
        frequency.alias(names[1]),
        amount.alias(names[2]),
        r.alias(f"r_score_{suffix}"),
        f.alias(f"f_score_{suffix}"),
        v.alias(f"v_score_{suffix}"),
        total.alias(f"rfv_score_{suffix}"),
        segment_name(total).alias(f"cluster_rfv_{suffix}"),
    ]


def total_score_columns(reference_date: _dt.date = REFERENCE_DATE, bands: Bands = DEFAULT_BANDS) -> list[Column]:
    return _scored(
        F.col("last_date_all"), F.col("freq_all"), F.col("val_all"), "total",
        ("recencia_dias_total", "frequencia_total", "valor_total_geral"), reference_date, bands,
    )


def product_score_columns(reference_date: _dt.date = REFERENCE_DATE, bands: Bands = DEFAULT_BANDS) -> list[Column]:
    return _scored(
        F.col("last_date_prod"), F.col("freq_prod"), F.col("val_prod"), "prod",
        ("recencia_dias_prod", "frequencia_prod", "valor_total_prod"), reference_date, bands,
    )


def customer_segments(
    customers: DataFrame,
    transactions: DataFrame,
    reference_date: _dt.date = REFERENCE_DATE,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """Overall RFV scores and segment per customer row (repeats kept); a NULL
    id matches no transactions."""
    totals = metrics_total(transactions)
    joined = customers.select("ID_PESSOA").join(totals, "ID_PESSOA", "left")
    return joined.select("ID_PESSOA", *total_score_columns(reference_date, bands))


def product_segments(
    customers: DataFrame,
    transactions: DataFrame,
    reference_date: _dt.date = REFERENCE_DATE,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """RFV scores and segment per customer row and product bought (one row
    with NULL product for customers without positive purchases)."""
    by_product = metrics_by_product(transactions)
    joined = customers.select("ID_PESSOA").join(by_product, "ID_PESSOA", "left")
    return joined.select("ID_PESSOA", "PRODUTO", *product_score_columns(reference_date, bands))


CUBE_COLUMNS = [
    "ID_PESSOA", "CIDADE", "NIVEL_CLIENTE", "PRODUTO",
    "recencia_dias_prod", "frequencia_prod", "valor_total_prod",
    "r_score_prod", "f_score_prod", "v_score_prod", "rfv_score_prod", "cluster_rfv_prod",
    "recencia_dias_total", "frequencia_total", "valor_total_geral",
    "r_score_total", "f_score_total", "v_score_total", "rfv_score_total", "cluster_rfv_total",
]


def rfv_cube(
    customers: DataFrame,
    transactions: DataFrame,
    reference_date: _dt.date = REFERENCE_DATE,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """The gold customer × product RFV cube.

    ``customers`` are silver customer rows (``ID_PESSOA``,
    ``CIDADE_PADRONIZADA``, ``NIVEL_CLIENTE``); ``transactions`` silver
    transaction rows.  Each customer row yields one row per product group
    of its id (NULL product being a group) or one row with NULL product and
    no metrics; transactions of unknown ids are ignored.
    """
    metrics = with_totals(metrics_by_product(transactions))
    cust = customers.select(
        "ID_PESSOA",
        F.col("CIDADE_PADRONIZADA").alias("CIDADE"),
        "NIVEL_CLIENTE",
    )
    joined = cust.join(metrics, "ID_PESSOA", "left")
    return joined.select(
        "ID_PESSOA", "CIDADE", "NIVEL_CLIENTE", "PRODUTO",
        *product_score_columns(reference_date, bands),
        *total_score_columns(reference_date, bands),
    )
