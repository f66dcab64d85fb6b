"""Reading the corpus tables and writing the intermediate ones."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from retentio.session import new_run_dir
from retentio.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels")


def new_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Frees the disk that a query's shuffles took once its result is written.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folders that this process wrote, by the table read back from them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, job: str, settings: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back: later steps
    neither repeat its work nor depend on the executors that did it.

    ``settings``: of Spark, for this write only."""
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    settings = {FREE_SHUFFLES: "true", **settings}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once all that reads them is written."""
    for table in tables:
        spark, path = table.sparkSession, _folders.pop(table)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
