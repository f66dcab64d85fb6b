"""Exact duplicate documents, kept as the state of a stream.

Documents arrive as a stream of files.  The state holds one entry for each
text digest and never expires: how many documents had it, the greatest
document id, and where that document lies.  It is kept on disk by the state
store, with its checkpoint in the shared work folder, and read back as a
table.  Documents that share a digest are then compared byte for byte with the
one that stays; where a digest covers different texts, the texts decide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.tables import stored

#: The state lies on disk; its many small stores allocate no space ahead and save changes only.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def sha256_of(text: Column) -> Column:
    return F.sha2(text, 256)


def content() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def absorb(spark: SparkSession, path: str, checkpoint: str,
           digest: Callable[[Column], Column] = sha256_of, files_per_batch: int = 1000) -> None:
    """Take the files at ``path`` that ``checkpoint`` has not seen into the
    state.  May be called again after new files have arrived, or after a stop.
    ``path`` is a Parquet file or a folder of them."""
    # A pattern that matches the name itself makes one file and a folder alike.
    pattern = f"{path[:-1]}[{path[-1]}]"
    arriving = (spark.readStream.schema(spark.read.parquet(path).schema)
                .option("maxFilesPerTrigger", files_per_batch).parquet(pattern))
    seen = arriving.select(
        digest(content()).alias("digest"), "doc_id",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    ).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("doc_id", "file", "row")).alias("last"))
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state as a table: digest, group_size, keep_id, keep_file, keep_row."""
    entries = spark.read.format("statestore").load(checkpoint)
    names = entries.schema["value"].dataType.names
    count, last = (F.col("value").getField(name) for name in names[:2])
    return entries.select(
        F.col("key").getField(entries.schema["key"].dataType.names[0]).alias("digest"),
        count.alias("group_size"), last.getField("doc_id").alias("keep_id"),
        last.getField("file").alias("keep_file"), last.getField("row").alias("keep_row"))


def decisions(docs: DataFrame, known: DataFrame, digest: Callable[[Column], Column] = sha256_of) -> DataFrame:
    """One row for each row of ``docs``: doc_id, digest, keep_id, group_size.

    ``known`` is the state after it has absorbed ``docs``.  Null texts count
    as empty ones.  Among equal texts the greatest doc_id stays.
    """
    # Ids and digests first: texts only move for documents that share a digest.
    found = stored(
        docs.select("doc_id", digest(content()).alias("digest"))
        .join(known.select("digest", "group_size", "keep_id"), "digest"), "exact_dedup_hits")
    shared = found.where("group_size > 1")
    texts = stored(docs.select("doc_id", content().alias("content")).join(shared.hint("shuffle_hash"), "doc_id"),
                   "exact_dedup_texts")
    keepers = texts.where("doc_id = keep_id").select("keep_id", F.col("content").alias("kept_content"))
    differing = stored(texts.join(keepers, "keep_id").where("content <> kept_content").select("digest").distinct(),
                       "exact_dedup_collisions")
    if differing.isEmpty():
        return found
    # A digest stood for several texts: group those documents by the texts themselves.
    again = texts.join(differing, "digest", "left_semi")
    groups = again.groupBy("content").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    split = again.select("doc_id", "digest", "content").join(groups, "content")
    return found.join(differing, "digest", "left_anti").unionByName(split.drop("content"))
