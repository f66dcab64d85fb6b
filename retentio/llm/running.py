"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.tables import stored

#: How two partial totals become one.
COMBINED: dict[Callable[[Column], Column], Callable[[Column, Column], Column]] = {
    F.sum: lambda a, b: a + b,
    F.bit_xor: lambda a, b: a.bitwiseXOR(b),
}


def running(rows: DataFrame, by: str, order: Sequence[Column | str], **totals: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """``rows`` with totals over the rows of their group up to and including their own.

    ``totals`` names each new column and gives (``F.sum`` or ``F.bit_xor``, what
    to add up, integers and never null).  Rows with a null in ``by`` are a group
    too.  A group may hold any share of the rows: tasks take ranges of (``by``,
    ``order``), and what lies before a range is known from totals per task.
    Rows equal in ``order`` follow each other in any order.
    """
    dealt = stored(rows.repartitionByRange(by, *order).withColumn("task", F.spark_partition_id()), "ranges")
    per_task = dealt.groupBy(by, "task").agg(*(how(value).alias(name) for name, (how, value) in totals.items()))
    earlier = Window.partitionBy(by).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Of all groups in a task only the first can have begun before it, so there is one row per task at most.
    before = per_task.select(
        F.col(by).alias("group"), F.col("task").alias("at"), F.count(F.lit(1)).over(earlier).alias("tasks"),
        *(how(F.col(name)).over(earlier).alias(f"{name}_before") for name, (how, _) in totals.items())).where("tasks > 0")
    so_far = Window.partitionBy(by, "task").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = dealt.select("*", *(how(value).over(so_far).alias(name) for name, (how, value) in totals.items()))
    joined = inside.join(F.broadcast(before), (F.col("task") == F.col("at")) & F.col(by).eqNullSafe(F.col("group")), "left")
    return joined.select(*rows.columns, *(
        COMBINED[how](F.col(name), F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name, (how, _) in totals.items()))
