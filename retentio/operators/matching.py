"""Fuzzy standardisation of free-text labels against a canonical list.

Plan shape (for both cities and products)::

    values ──distinct raw text (map-side partial aggregation)──► match keys
           ──keys × canonical index (broadcast by the planner on its size)──►
           scores (pandas UDF on distinct pairs only) ──max_by per key──► best
           ──written as a small mapping table and read back
    rows ◄──join on the raw text (broadcast hash join when the mapping is
            small, else a sort-merge join with AQE skew splitting)── mapping

Only distinct spellings are ever keyed and scored, so the Python scorer sees
a tiny fraction of the rows; everything else stays in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentio.functions import fuzzy, text

MATCH_THRESHOLD = 80.0

# The canonical products of the retention study, in priority order (earlier
# wins a tie).
CANONICAL_PRODUCTS = ("Vale Pre Pago", "Recarga Digital")



def canonical_dimension_scan(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Labels of a canonical list file, one per line: trimmed (Unicode
    whitespace), blank lines skipped, ``position`` numbering the kept lines
    in file order.  The list is a small fixed file; numbering uses one
    ordered window over it."""
    kept = (
        lines.select(F.col(line_no).alias("_line_no"), text.unicode_trim(F.col(line)).alias("label"))
        .where(F.col("label") != "")
    )
    return kept.select(
        F.row_number().over(Window.orderBy("_line_no")).cast("int").alias("position"),
        "label",
    )


def canonical_index(dimension: DataFrame) -> DataFrame:
    """Key each canonical label; drop empty keys; on a key clash keep the
    smallest position and the label at the largest position."""
    keyed = dimension.select("position", "label", text.match_key(F.col("label")).alias("key"))
    return (
        keyed.where(F.col("key") != "")
        .groupBy("key")
        .agg(
            F.min("position").cast("int").alias("position"),
            F.max_by("label", "position").alias("label"),
        )
    )


def product_index(spark: SparkSession, products: Sequence[str] = CANONICAL_PRODUCTS) -> DataFrame:
    """Canonical index of a short inline product list."""
    dim = spark.createDataFrame(
        [(i + 1, p) for i, p in enumerate(products)], "position int, label string"
    )
    return canonical_index(dim)


def candidate_scores(keys: DataFrame, index: DataFrame, key: str = "q") -> DataFrame:
    """Score keys against every canonical key (an empty key scores 0).

    ``keys`` holds one row per distinct raw value with its key in column
    ``key`` (several spellings may share a key); the result has ``q,
    canon_key, position, label, score`` with the unrounded weighted ratio, a
    key repeated once per spelling.  Keys are deliberately neither
    de-duplicated nor filtered here: an aggregate or a filter on the key
    directly above a distinct on the raw values lets the optimizer move it
    below that distinct and compute keys on every input row.
    Every key must meet every canonical label by definition.  The planner
    broadcasts the canonical index when its size estimate is below
    ``spark.sql.autoBroadcastJoinThreshold`` (a canonical list is a small
    file) and pairs the sides without a broadcast otherwise.
    """
    queries = keys.select(F.col(key).alias("q"))
    canon = index.select(F.col("key").alias("canon_key"), "position", "label")
    pairs = queries.crossJoin(canon)
    return pairs.withColumn("score", fuzzy.weighted_ratio_col(F.col("q"), F.col("canon_key")))


def non_empty_keys(scores: DataFrame) -> DataFrame:
    """Score rows of non-empty keys only.

    An empty key always scores 0, so ``score > 0 OR q <> ''`` keeps exactly
    the non-empty keys; because the condition reads the scorer's output it
    stays above the scorer instead of being pushed below the distinct raw
    values (where it would compute keys on every input row).
    """
    return scores.where((F.col("score") > 0) | (F.col("q") != ""))


def best_match(scores: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Best candidate per key: highest score, then smallest position."""
    best = scores.groupBy("q").agg(
        F.max_by(
            F.struct("canon_key", "position", "label", "score"),
            F.struct(F.col("score"), -F.col("position")),
        ).alias("b")
    )
    return best.select(
        "q",
        F.col("b.canon_key").alias("best_key"),
        F.col("b.position").alias("position"),
        F.col("b.label").alias("label"),
        F.col("b.score").alias("score"),
        (F.col("b.score") >= F.lit(threshold)).alias("accepted"),
    )


def label_mapping(
    df: DataFrame,
    column: str,
    index: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    materialize_to: str | None = None,
) -> DataFrame:
    """Distinct non-NULL raw texts of ``column`` (``raw``) with their key
    ``q`` and best candidate (``best_key, position, label, score,
    accepted``); an empty key gets score 0 and is never accepted, and with
    an empty index every candidate column is NULL.

    With ``materialize_to`` the mapping is written there as Parquet and read
    back.  The planner then knows its true size: joining it to the rows is a
    broadcast hash join when it is small (no shuffle of the large side) and a
    sort-merge join otherwise; the lineage is also cut at the mapping.
    """
    raw = (
        df.select(F.col(column).alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
        .withColumn("q", text.match_key(F.col("raw")))
    )
    best = best_match(candidate_scores(raw, index), threshold)
    mapping = raw.join(best, "q", "left")
    if materialize_to is None:
        return mapping
    mapping.write.mode("overwrite").parquet(materialize_to)
    return df.sparkSession.read.parquet(materialize_to)


def standardize_cities(
    customers: DataFrame,
    index: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    column: str = "CIDADE",
    values: DataFrame | None = None,
    materialize_to: str | None = None,
) -> DataFrame:
    """Add ``CIDADE_PADRONIZADA``, ``CITY_MATCH_KEY`` and ``CITY_MATCH_SCORE``.

    NULL city: NULL label, NULL key, score 0.  Empty key or no candidate:
    display form of the raw city, NULL key, score 0.  Otherwise the best
    candidate: its display label and key when the unrounded score reaches
    ``threshold``, else the display form of the raw city and a NULL key; the
    score is the best score either way.

    ``values``, when given, is a cheaper source of the same non-NULL
    ``column`` values (such as a one-column scan of the snapshot) from which
    the distinct values are taken; ``materialize_to`` as in
    :func:`label_mapping`.
    """
    if column not in customers.columns:
        raise ValueError(f"column {column} is required for city standardisation")
    source = customers if values is None else values
    mapping = label_mapping(source, column, index, threshold, materialize_to).select(
        F.col("raw").alias("_raw"),
        F.when(F.col("accepted"), text.display_label(F.col("label")))
        .otherwise(text.display_label(F.col("raw"))).alias("_label"),
        F.when(F.col("accepted"), F.col("best_key")).alias("_key"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("_score"),
    )
    joined = customers.join(mapping, customers[column] == mapping["_raw"], "left")
    return joined.select(
        *[customers[c] for c in customers.columns],
        F.col("_label").alias("CIDADE_PADRONIZADA"),
        F.col("_key").alias("CITY_MATCH_KEY"),
        F.when(customers[column].isNull(), F.lit(0.0)).otherwise(F.col("_score")).alias("CITY_MATCH_SCORE"),
    )


def standardize_products(
    transactions: DataFrame,
    index: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    column: str = "PRODUTO",
    values: DataFrame | None = None,
    materialize_to: str | None = None,
) -> DataFrame:
    """Add ``PRODUTO_PADRONIZADO``: the canonical label when the best score
    reaches ``threshold``, else the product text unchanged; NULL stays NULL.
    ``values`` and ``materialize_to`` as in :func:`standardize_cities`."""
    if column not in transactions.columns:
        raise ValueError(f"column {column} is required for product standardisation")
    source = transactions if values is None else values
    mapping = label_mapping(source, column, index, threshold, materialize_to).select(
        F.col("raw").alias("_raw"),
        F.when(F.col("accepted"), F.col("label")).otherwise(F.col("raw")).alias("_std"),
    )
    joined = transactions.join(mapping, transactions[column] == mapping["_raw"], "left")
    cols = []
    for c in transactions.columns:
        cols.append(transactions[c])
        if c == column:
            cols.append(F.col("_std").alias("PRODUTO_PADRONIZADO"))
    return joined.select(*cols)


def infer_canonical_topk(values: Column | str, df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL labels after trimming and word-run
    title case; ties by label; ``rank`` from 1.  Rows are first counted per
    raw spelling (partial aggregation), so the label is computed once per
    spelling rather than per row."""
    col = F.col(values) if isinstance(values, str) else values
    per_spelling = (
        df.select(col.alias("raw")).where(F.col("raw").isNotNull())
        .groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    )
    counted = (
        per_spelling.select(text.title_word_runs(text.unicode_trim(F.col("raw"))).alias("label"), "n")
        .groupBy("label")
        .agg(F.sum("n").alias("n"))
    )
    order = [F.desc("n"), F.asc("label")]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "label", "n")


def mapping_audit(standardized: DataFrame) -> DataFrame:
    """Distinct (raw city, label, key, score), by label then raw city with
    NULLs last."""
    cols = ["CIDADE", "CIDADE_PADRONIZADA", "CITY_MATCH_KEY", "CITY_MATCH_SCORE"]
    return (
        standardized.select(*cols)
        .distinct()
        .orderBy(F.asc_nulls_last("CIDADE_PADRONIZADA"), F.asc_nulls_last("CIDADE"))
    )


def match_coverage(standardized: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Rows, matched rows (score at least ``threshold``) and their share in
    percent (NULL with no rows)."""
    agg = standardized.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("CITY_MATCH_SCORE") >= F.lit(threshold)).alias("n_matched"),
    )
    return agg.select(
        "n_rows",
        "n_matched",
        F.when(F.col("n_rows") > 0, F.lit(100.0) * F.col("n_matched") / F.col("n_rows")).alias("coverage_pct"),
    )


def distinct_labels(standardized: DataFrame, column: str = "PRODUTO_PADRONIZADO") -> DataFrame:
    """Distinct standardised labels with their row counts, NULL last."""
    return (
        standardized.groupBy(F.col(column).alias("label"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.asc_nulls_last("label"))
    )


def city_match_review_queue(standardized: DataFrame, index: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Raw cities with a non-empty key that failed to match, with their best
    rejected candidate and how many rows use them, most used first."""
    unmatched = (
        standardized.where(F.col("CIDADE").isNotNull() & F.col("CITY_MATCH_KEY").isNull())
        .groupBy("CIDADE")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    mapping = label_mapping(unmatched, "CIDADE", index, threshold).select(
        F.col("raw").alias("CIDADE"), F.col("q").alias("key"), F.col("label").alias("best_label"), "score"
    )
    # Keep non-empty keys; the score test keeps the filter above the scorer.
    return (
        unmatched.join(mapping, "CIDADE", "inner")
        .where((F.col("score") > 0) | (F.col("key") != ""))
        .select("CIDADE", "key", "best_label", "score", "n_rows")
        .orderBy(F.desc("n_rows"), F.asc("CIDADE"))
    )
