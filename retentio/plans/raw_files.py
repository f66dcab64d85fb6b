"""From the raw files of a day's extracts to the gold cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.functions import text
from retentio.operators import cleaning
from retentio.plans import refresh
from retentio.sources import landing, tables

#: Each dataset's table and its data columns.
EXTRACTS = {
    "clientes": (tables.CUSTOMER_EXTRACT, ("id_pessoa", "cidade", "nivel_cliente", "data_alteracao_nivel", "observacao")),
    "transacoes": (tables.TRANSACTION_EXTRACT, ("id_pessoa", "data", "produto", "valor_transacao", "num_loja")),
}
#: Holds a cell of a column that the table doesn't have, if a record has one.
OTHER = "outra_coluna"


def snapshot(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The records of ``files`` (content, ingest_date) as rows of an extract table.

    Columns are found by their normalised header, whatever their order; one
    that a file lacks is NULL."""
    records = landing.named_records(files, [name.upper() for name in columns])
    filled = F.filter("others", lambda cell: ~text.is_blank_or_null_token(cell))
    return records.select(*(F.get("cells", F.lit(k)).alias(name) for k, name in enumerate(columns)),
                          F.get(filled, F.lit(0)).alias(OTHER), "ingest_date")


def refresh_from_files(spark: SparkSession, files: DataFrame, cities: DataFrame, out_root: str) -> DataFrame:
    """Land ``files``, take each dataset's newest day and run the whole flow on it.

    A day's extract may come in several files.  Of files that arrived from one
    source on one day only the latest counts.  Leaves under ``out_root`` the
    landing with its manifests, the ingest log, the two extracts as tables and
    all that :func:`refresh.refresh_raw_to_gold` writes; returns the stored cube.
    Raises :class:`cleaning.NoSnapshotError` if a dataset has no file.
    """
    per = ("ingest_date", "dataset", "source_file")
    missing = landing.report_missing_datasets(files, tuple(EXTRACTS))
    if missing:
        raise cleaning.NoSnapshotError(f"no file for {', '.join(missing)}")
    root = f"{out_root}/landing"
    landing.land_files(files, root, per)
    manifests = landing.manifests(files, root, per)
    manifests.write.mode("overwrite").parquet(f"{out_root}/manifests")
    manifests = spark.read.parquet(f"{out_root}/manifests")
    landing.write_manifests(manifests, root)
    landing.append_log(manifests, f"{out_root}/ingest_log")

    landed = spark.read.option("pathGlobFilter", "*.parquet").parquet(root)
    days = {r.dataset: r.day for r in landed.groupBy("dataset").agg(F.max("ingest_date").alias("day")).collect()}  # two rows
    for dataset, (name, columns) in EXTRACTS.items():
        newest = landed.where((F.col("dataset") == dataset) & (F.col("ingest_date") == F.lit(days[dataset])))
        snapshot(newest, columns).write.mode("overwrite").parquet(f"{out_root}/extracts/{name}.parquet")
    cities.write.mode("overwrite").parquet(f"{out_root}/extracts/{tables.CITY_CANON}.parquet")
    return refresh.refresh_raw_to_gold(
        spark, f"{out_root}/extracts", out_root, customer_day=days["clientes"], transaction_day=days["transacoes"])
