"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.tables import discard, stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``edges``: two columns of one orderable type; loops and repeats are fine,
    and only nodes with an edge to another appear, each with its root.  Every
    round hangs each node's greater neighbours, then its smaller ones, on the
    smallest (large-star and small-star steps); the number of edges never
    grows, and each round is a written table.
    """
    a, b = edges.columns
    current = stored(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "component_edges")
    while True:
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct(F.col("node"), F.col("least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("edge")).select("edge.*")
        last, current = current, stored(small.where("node <> root").distinct(), "component_edges")
        discard(last)
        # Done when every node has one root, which has none itself.
        ends = current.select(F.explode(F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("roots")),
                                                F.struct(F.col("root").alias("end"), F.lit(0).alias("roots")))).alias("end")).select("end.*")
        open_ends = ends.groupBy("end").agg(F.sum("roots").alias("roots"), F.min("roots").alias("least")).where("roots > 1 or roots > least")
        if open_ends.agg(F.count(F.lit(1))).first()[0] == 0:
            roots = current.select(F.col("root").alias("node"), "root").distinct()
            return current.unionByName(roots)
