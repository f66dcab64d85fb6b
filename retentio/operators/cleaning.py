"""Bronze cleaning: snapshot selection, header names, trimming, missing values,
empty rows and typed coercion of the customer and transaction extracts.

All steps are narrow (row by row) except :func:`latest_snapshot`, which reads
the greatest ingest date once and filters on it as a literal, so a table
partitioned by ``ingest_date`` is pruned to one partition at planning time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retentio.functions import parse, text

INGEST_DATE = "INGEST_DATE"


class NoSnapshotError(RuntimeError):
    """Raised when a snapshot table holds no snapshot at all."""


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, StringType) and f.name not in skip
    ]


def _map_columns(df: DataFrame, names: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    chosen = set(names)
    return df.select(*[
        fn(F.col(f"`{c}`")).alias(c) if c in chosen else F.col(f"`{c}`")
        for c in df.columns
    ])


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from every text column."""
    return _map_columns(df, string_columns(df), text.unicode_trim)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn empty, whitespace-only and null-token text cells into NULL."""
    return _map_columns(df, string_columns(df), text.blank_to_null)


def drop_empty_rows(df: DataFrame, data_columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows whose data cells are all missing under the null rule of
    :func:`blank_to_null`; other rows are returned unchanged."""
    cols = list(data_columns) if data_columns is not None else [
        c for c in df.columns if c.lower() != "ingest_date"
    ]
    if not cols:
        return df
    all_missing = F.lit(True)
    for c in cols:
        col = F.col(f"`{c}`")
        missing = text.is_blank_or_null_token(col.cast("string")) if c in string_columns(df) else col.isNull()
        all_missing = all_missing & missing
    return df.where(~all_missing)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to UPPER_SNAKE (accents kept); fail on collisions."""
    names = [text.python_normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalise to {new!r}"
            )
        seen[new] = original
    return df.toDF(*names)


def newest_snapshot_date(df: DataFrame, date_column: str = "ingest_date"):
    """The greatest snapshot date (a one-column aggregate that Parquet
    footers can answer); raises :class:`NoSnapshotError` on an empty table."""
    newest = df.agg(F.max(F.col(date_column)).alias("d")).first()["d"]
    if newest is None:
        raise NoSnapshotError("no snapshot found: the table has no rows")
    return newest


def latest_snapshot(df: DataFrame, date_column: str = "ingest_date") -> DataFrame:
    """Rows of the newest snapshot (greatest ``date_column``), unchanged.

    The greatest date is read first and applied as a literal filter, which
    prunes date partitions at planning time.  Raises
    :class:`NoSnapshotError` when the table is empty.
    """
    return df.where(F.col(date_column) == F.lit(newest_snapshot_date(df, date_column)))


def cleaned_values(df: DataFrame, column: str) -> DataFrame:
    """One column of an extract under its normalised name, cleaned (null
    rule, then trim).  Its non-NULL values are exactly those the column has
    in :func:`clean_snapshot`, since a row with a non-NULL cell is never
    empty; it reads one column instead of the whole table."""
    for raw in df.columns:
        if text.python_normalize_name(raw) == column:
            return df.select(text.clean_text(F.col(f"`{raw}`")).alias(column))
    raise ValueError(f"column {column} not found")


@dataclass(frozen=True)
class SnapshotSpec:
    """How one extract is typed after cleaning: parsers by normalised column
    name, and the columns that must exist."""

    parsers: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    required: tuple[str, ...] = ()


CUSTOMER_SPEC = SnapshotSpec(
    parsers={
        "NIVEL_CLIENTE": parse.parse_double,
        "DATA_ALTERACAO_NIVEL": parse.parse_timestamp,
    },
)

TRANSACTION_SPEC = SnapshotSpec(
    parsers={
        "DATA": parse.parse_timestamp,
        "VALOR_TRANSACAO": parse.parse_double,
    },
)


def text_column(name: str) -> str:
    """Name of the hidden column that carries the cleaned text of a parsed
    column through the pipeline (see ``keep_text``)."""
    return f"_{name}_TEXT"


def clean_snapshot(df: DataFrame, spec: SnapshotSpec, keep_text: Iterable[str] = ()) -> DataFrame:
    """Clean and type rows of one snapshot (no snapshot selection).

    Header names are normalised; every text cell gets the null rule and is
    trimmed; rows whose data cells are then all NULL are dropped (repeats
    stay); the columns of ``spec`` are parsed, bad values becoming NULL;
    other columns pass through as cleaned text.  For each parsed column named
    in ``keep_text`` the cleaned text is kept too, as :func:`text_column`
    (money is rounded from the exact text later, never from a double).
    """
    df = normalize_columns(df)
    missing = [c for c in spec.required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    texts = string_columns(df)
    # A row is empty when every data cell is missing; testing the raw cells
    # (rather than cleaned ones) spares trimming columns a job never reads.
    data_cols = [c for c in df.columns if c != INGEST_DATE]
    all_missing = F.lit(True)
    for c in data_cols:
        col = F.col(f"`{c}`")
        all_missing = all_missing & (text.is_blank_or_null_token(col) if c in texts else col.isNull())
    kept = _map_columns(df.where(~all_missing), texts, text.clean_text)
    keep = [c for c in keep_text if c in spec.parsers and c in kept.columns]
    return kept.select(
        *[
            spec.parsers[c](F.col(f"`{c}`")).alias(c) if c in spec.parsers else F.col(f"`{c}`")
            for c in kept.columns
        ],
        *[F.col(f"`{c}`").alias(text_column(c)) for c in keep],
    )


def validate_snapshot(df: DataFrame, spec: SnapshotSpec, keep_text: Iterable[str] = ()) -> DataFrame:
    """Newest snapshot of an extract, cleaned and typed by ``spec``."""
    return clean_snapshot(latest_snapshot(df), spec, keep_text)


def validate_customers(customer_extract: DataFrame) -> DataFrame:
    """Newest customer snapshot: ID_PESSOA, CIDADE, OBSERVACAO as cleaned
    text, NIVEL_CLIENTE as a number, DATA_ALTERACAO_NIVEL as a timestamp."""
    return validate_snapshot(customer_extract, CUSTOMER_SPEC)


def validate_transactions(transaction_extract: DataFrame, keep_amount_text: bool = False) -> DataFrame:
    """Newest transaction snapshot: DATA as a timestamp, VALOR_TRANSACAO as a
    number, ID_PESSOA, PRODUTO and NUM_LOJA as cleaned text (store zeros
    kept).  With ``keep_amount_text`` the cleaned amount text rides along
    for exact rounding to cents."""
    keep = ("VALOR_TRANSACAO",) if keep_amount_text else ()
    return validate_snapshot(transaction_extract, TRANSACTION_SPEC, keep)
