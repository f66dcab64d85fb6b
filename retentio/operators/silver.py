"""Silver tables: typed customer and transaction rows, the customer primary
key check, and the incremental customer merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import parse
from retentio.operators.cleaning import text_column
from retentio.sources.published import publish

SILVER_CUSTOMER_COLUMNS = [
    "ID_PESSOA", "CIDADE", "NIVEL_CLIENTE", "DATA_ALTERACAO_NIVEL", "INGEST_DATE",
    "CIDADE_PADRONIZADA", "CITY_MATCH_KEY", "CITY_MATCH_SCORE",
]

SILVER_TRANSACTION_COLUMNS = [
    "ID_PESSOA", "DATA", "PRODUTO", "PRODUTO_PADRONIZADO", "VALOR_TRANSACAO",
    "NUM_LOJA", "INGEST_DATE",
]


class PrimaryKeyViolation(RuntimeError):
    """Raised when silver customer ids are NULL or repeated."""


def silver_customers(standardized: DataFrame) -> DataFrame:
    """Type standardised customer rows into the eight silver columns; nothing
    is filtered or de-duplicated."""
    return standardized.select(
        parse.parse_id(F.col("ID_PESSOA")).alias("ID_PESSOA"),
        F.col("CIDADE").cast("string").alias("CIDADE"),
        parse.round_tier(F.col("NIVEL_CLIENTE")).alias("NIVEL_CLIENTE"),
        F.to_date(F.col("DATA_ALTERACAO_NIVEL")).alias("DATA_ALTERACAO_NIVEL"),
        F.col("INGEST_DATE").cast("date").alias("INGEST_DATE"),
        "CIDADE_PADRONIZADA",
        "CITY_MATCH_KEY",
        parse.round_score(F.col("CITY_MATCH_SCORE")).alias("CITY_MATCH_SCORE"),
    )


def silver_transactions(standardized: DataFrame, amount_text: str | None = text_column("VALOR_TRANSACAO")) -> DataFrame:
    """Type standardised transaction rows into the seven silver columns.

    Money is the exact decimal value of the cleaned amount text rounded half
    away from zero to cents (``10.005`` gives 10.01) when the text column
    ``amount_text`` is present, else the double amount rounded the same way.
    No filter and no de-duplication.
    """
    if amount_text and amount_text in standardized.columns:
        cents = parse.parse_cents(F.col(amount_text))
    else:
        cents = parse.cents_from_double(F.col("VALOR_TRANSACAO"))
    return standardized.select(
        parse.parse_id(F.col("ID_PESSOA")).alias("ID_PESSOA"),
        F.to_date(F.col("DATA")).alias("DATA"),
        "PRODUTO",
        "PRODUTO_PADRONIZADO",
        cents.alias("VALOR_TRANSACAO"),
        "NUM_LOJA",
        F.col("INGEST_DATE").cast("date").alias("INGEST_DATE"),
    )


def primary_key_violations(customers: DataFrame, key: str = "ID_PESSOA") -> DataFrame:
    """Key values that break a primary key: NULL (with its row count) and
    every value on two or more rows (with its row count)."""
    counts = customers.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col(key).isNull() | (F.col("n") > 1))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values (NULLs equal to each other) on more than one row, with
    their count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def publish_customers(customers: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the silver customer table ``name`` under ``root`` if its primary key holds.

    Otherwise the stored table stays as it is, every violating key is published
    as ``<name>_key_violations`` (on each check), and
    :class:`PrimaryKeyViolation` tells their number and that place."""
    report = f"{name}_key_violations"
    bad = publish(root, {report: primary_key_violations(customers)})[report].count()
    if bad:
        raise PrimaryKeyViolation(f"{bad} silver customer keys are missing or repeated, see table {report} in {root}")
    return publish(root, {name: customers})[name]
