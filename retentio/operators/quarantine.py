"""Splitting silver rows into valid ones and rejected ones with their reasons."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "ID_PESSOA"


def _reasons(**when: Column) -> Column:
    """The names of the conditions that hold."""
    return F.array_compact(F.array(*(F.when(F.coalesce(holds, F.lit(False)), name) for name, holds in when.items())))


def split_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected customers, the latter with ``reasons``.

    Rejected are rows without an id (``id_missing``), all rows of an id whose
    rows differ (``id_conflict``), and of equal rows all but one (``repeated``)."""
    distinct = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = distinct.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("id")).agg(F.count(F.lit(1)).alias("versions"))
    known = distinct.join(versions, F.col(KEY) == F.col("id"), "left").drop("id")
    valid = F.coalesce(F.col("versions") == 1, F.lit(False))
    reasons = _reasons(id_missing=F.col(KEY).isNull(), id_conflict=F.col("versions") > 1, repeated=valid)
    spare = F.col("copies") - valid.cast("int")
    rejected = known.where(spare > 0).select(*customers.columns, reasons.alias("reasons"), F.explode(F.sequence(F.lit(1), spare)).alias("copy"))
    return known.where(valid).select(*customers.columns), rejected.drop("copy")


def split_transactions(
    transactions: DataFrame, customers: DataFrame,
    date_lo: _dt.date = _dt.date(2000, 1, 1), date_hi: _dt.date = _dt.date(2024, 2, 1),
    amount_lo: float = 0.01, amount_hi: float = 1_000_000.00,
) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected transactions, the latter with ``reasons``.

    ``customers`` are the accepted ones.  Rejected are rows of no accepted
    customer (``id_unknown``) and rows whose date or amount is missing or out of
    its inclusive bounds (``date_invalid``, ``amount_invalid``).  Repeated rows
    are kept: a transaction has no key of its own."""
    known = customers.select(F.col(KEY).alias("id"))
    joined = transactions.join(known, F.col(KEY) == F.col("id"), "left")
    within = lambda name, low, high: F.coalesce(F.col(name).between(low, high), F.lit(False))
    amount = (F.lit(bound).cast("decimal(18,2)") for bound in (amount_lo, amount_hi))
    reasons = _reasons(id_unknown=F.col("id").isNull(), date_invalid=~within("DATA", F.lit(date_lo), F.lit(date_hi)),
                       amount_invalid=~within("VALOR_TRANSACAO", *amount))
    marked = joined.select(*transactions.columns, reasons.alias("reasons"))
    return marked.where(F.size("reasons") == 0).drop("reasons"), marked.where(F.size("reasons") > 0)


def rejection_counts(**rejected: DataFrame) -> DataFrame:
    """dataset, ID_PESSOA, reason and n_rows; a row with several reasons counts under each."""
    counted = None
    for dataset, rows in rejected.items():
        found = rows.select(F.lit(dataset).alias("dataset"), KEY, F.explode("reasons").alias("reason"))
        found = found.groupBy("dataset", KEY, "reason").agg(F.count(F.lit(1)).alias("n_rows"))
        counted = found if counted is None else counted.unionByName(found)
    return counted
