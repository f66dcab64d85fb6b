"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _next_root(up: DataFrame) -> DataFrame:
    return up.select(F.col("node").alias("root"), F.col("root").alias("next"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with.

    ``links`` has two columns of one orderable type; repeats, loops and either
    direction are fine.  Nodes without a link to another one don't appear.

    Every round hangs each node on its smallest neighbour and keeps only links
    between what is still apart, so the graph at least shrinks by half unless it
    is one long chain.  Rounds are tables under ``folder``, which must be new.
    """
    spark, (a, b) = links.sparkSession, links.columns

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    apart = written(links.where(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b")).distinct(), "links_0")
    roots, number = None, 0
    while roots is None or not apart.isEmpty():
        number += 1
        both = apart.unionByName(apart.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
        up = written(up, f"up_{number}")
        up = written(up.join(_next_root(up), "root").select("node", F.col("next").alias("root")), f"roots_{number}")
        moved = lambda column: up.select(F.col("node").alias(column), F.col("root").alias(f"{column}_root"))
        apart = written(
            apart.join(moved("a"), "a").join(moved("b"), "b").where("a_root <> b_root")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), f"links_{number}")
        if roots is None:
            roots = up
        else:
            roots = written(roots.join(_next_root(up), "root", "left").select("node", F.coalesce("next", "root").alias("root")), f"all_{number}")
    return roots
