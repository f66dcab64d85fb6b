"""Structured Streaming jobs over the transaction extract.

* :func:`stream_to_silver` cleans, standardises and types each arriving row
  and appends it to a silver table.  Each micro-batch is written by
  ``foreachBatch`` into its own ``batch_id=<n>`` partition with dynamic
  partition overwrite, so a batch replayed after a failure replaces its own
  output: together with the checkpointed source offsets every input row ends
  up exactly once in the table, across any number of restarts.
* :func:`stream_customer_metrics` keeps each customer's running last date,
  count and amount of positive transactions in the checkpointed state store
  and emits the updated totals of every micro-batch to a keyed table (see
  :mod:`retentio.sources.versioned`), whose read resolves the newest version
  of each key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from retentio.operators import cleaning, matching, rfv, silver
from retentio.sources import versioned

TRANSACTION_EXTRACT_SCHEMA = StructType([
    StructField("id_pessoa", StringType()),
    StructField("data", StringType()),
    StructField("produto", StringType()),
    StructField("valor_transacao", StringType()),
    StructField("num_loja", StringType()),
    StructField("ingest_date", DateType()),
])


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction extract at ``path``, one Parquet file or a folder of
    them that may still grow, as a stream."""
    reader = spark.readStream.schema(TRANSACTION_EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that matches the name itself takes a file and a folder alike.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def silver_rows(batch: DataFrame, mapping_path: str | None = None) -> DataFrame:
    """Row-by-row silver typing of raw transaction rows of any snapshot:
    cleaning, product standardisation and money rounding.  With
    ``mapping_path`` the batch's product mapping is written there first, so
    joining it is a broadcast decided on its real size."""
    spark = batch.sparkSession
    cleaned = cleaning.clean_snapshot(batch, cleaning.TRANSACTION_SPEC, ("VALOR_TRANSACAO",))
    standardized = matching.standardize_products(
        cleaned, matching.product_index(spark), materialize_to=mapping_path
    )
    return silver.silver_transactions(standardized)


def stream_to_silver(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Start the silver load of a transaction stream; returns the query."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The mapping sits under a folder whose name starts with "_", which
        # readers of the output table skip.
        mapping = f"{output_path}/_product_mappings/batch_id={batch_id}"
        (
            silver_rows(batch, mapping)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output_path)
        )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silver_output(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(*silver.SILVER_TRANSACTION_COLUMNS)


def running_totals(stream: DataFrame, snapshot: _dt.date) -> DataFrame:
    """Streaming aggregate of positive transactions of one snapshot per id."""
    one = stream.where(F.col("ingest_date") == F.lit(snapshot))
    cleaned = cleaning.clean_snapshot(one, cleaning.TRANSACTION_SPEC, ("VALOR_TRANSACAO",))
    # Totals need no product, so the fuzzy product match is skipped here.
    typed = silver.silver_transactions(cleaned.withColumn("PRODUTO_PADRONIZADO", F.lit(None).cast("string")))
    return rfv.metrics_total(typed)


def stream_customer_metrics(stream: DataFrame, snapshot: _dt.date, table_path: str, checkpoint: str,
                            available_now: bool = True):
    """Start the per-customer running totals; each micro-batch's updated
    keys are written as a new version of those keys."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, table_path, batch_id)

    writer = (
        running_totals(stream, snapshot).writeStream.outputMode("update")
        .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_customer_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    return versioned.read_latest(spark, table_path, ["ID_PESSOA"]).select(
        "ID_PESSOA", "last_date_all", "freq_all", "val_all"
    )
