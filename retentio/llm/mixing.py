"""Mixing sources to target weights by Pareto order sampling.

Every document has an expected number of copies.  Its whole part is certain;
the rest is the chance of one more copy.  Documents are ranked by random odds
divided by the odds of that chance, and those ranked first are taken until
their source has its share: a sample of fixed size, in which likelier documents
come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.running import running
from retentio.llm.tables import stored

#: No document is taken more often than this.
MOST_COPIES = 3


def targets(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, its part of the mix.

    The mix is as large as all sources together and is shared by weight (above
    0).  No source gives more than ``most`` times its size; what it can't give
    the others share by weight.  Sources are stopped in the order of their size
    for each unit of weight, so running totals in that order tell what a unit of
    weight is worth once all smaller ones are stopped; the first source that can
    give as much settles it.
    """
    limit = F.col("source_size") * F.lit(float(most)) / F.col("weight")
    ranked = stored(running(
        sources.select("source", "source_size", "weight", limit.alias("limit"), F.lit(0).alias("all")), "all", ["limit", "source"],
        sizes=(F.sum, F.col("source_size")), weights=(F.sum, F.col("weight"))), "ranked_sources")
    whole = ranked.agg(F.sum("source_size").alias("total_size"), F.sum("weight").alias("total_weight"))
    unit = (F.col("total_size") - most * (F.col("sizes") - F.col("source_size"))) / (
        F.col("total_weight") - F.col("weights") + F.col("weight"))
    settled = ranked.crossJoin(F.broadcast(whole)).where(unit <= F.col("limit")).agg(
        F.min_by(unit, F.struct("limit", "source")).alias("unit"))  # one row
    target = F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * F.coalesce("unit", F.lit(float("inf"))))
    return ranked.crossJoin(F.broadcast(settled)).select("source", "source_size", "weight", target.alias("target"))


def _of_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``per_source``, whose first column holds the source; null is a source too.

    The table is stored, so the planner broadcasts it if it is small and else splits frequent sources."""
    found = stored(per_source, "per_source")
    name = found.columns[0]
    return rows.join(found, F.col("source").eqNullSafe(F.col(name)), "left").drop(name)


def mix(docs: DataFrame, sources: DataFrame, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, source, size, preference) with source_size, target and ``copies``, 0 to ``most``.

    ``sources`` is what :func:`targets` returns.  Within its source, a document
    is taken in proportion to ``preference`` (above 0; 1 for all gives every
    word the same chance).  What a source gives differs from its target by less
    than its largest document.  The same documents and seed give the same mix.
    Documents with one id share their random number; empty ones are never drawn.
    """
    preferred = sources.join(
        docs.groupBy(F.col("source").alias("name")).agg(F.sum(F.col("size") * F.col("preference")).alias("preferred")),
        F.col("source").eqNullSafe(F.col("name"))).select("name", "source_size", "target", "preferred")
    expected = F.coalesce(F.try_divide(F.col("target") * F.col("preference"), F.col("preferred")), F.lit(0.0))
    chance = F.col("expected") - F.col("certain")
    drawn = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = F.when((chance > 0) & (F.col("size") > 0), drawn / (1 - drawn) * (1 - chance) / chance)
    rows = stored(
        _of_source(docs.select("doc_id", "source", "size", "preference"), preferred)
        .withColumn("expected", F.least(expected, F.lit(float(most)))).withColumn("certain", F.floor("expected"))
        .select("doc_id", "source", "size", "source_size", "target", "certain", odds.alias("odds"),
                F.monotonically_increasing_id().alias("row")), "expected_copies")

    ranked = running(rows.where("odds is not null"), "source", ["odds", "doc_id", "size"], taken=(F.sum, F.col("size")))
    certain = rows.groupBy(F.col("source").alias("name")).agg(F.sum(F.col("size") * F.col("certain")).alias("certain_size"))
    ranked = stored(_of_source(ranked, certain).select(
        "source", "row", "size", "odds", "taken", (F.col("target") - F.col("certain_size")).alias("room")), "ranked_documents")
    fits = F.col("taken") <= F.col("room")
    # One more document of each source, that which comes nearest to the words still missing.
    gaps = ranked.groupBy(F.col("source").alias("name")).agg(
        (F.first("room") - F.coalesce(F.max(F.when(fits, F.col("taken"))), F.lit(0))).alias("gap"))
    last = _of_source(ranked.where(~fits), gaps).where("size < 2 * gap").groupBy("source").agg(
        F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "odds", "row")).alias("last"))
    more = ranked.where(fits).select("row").unionByName(last.select("last.row")).withColumn("more", F.lit(1))
    return rows.join(more, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("certain") + F.coalesce("more", F.lit(0))).alias("copies"))


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """A mix of ``docs`` (doc_id, text, source) in which the sources, in the order of
    their names with null last, have ``weights``, repeated as often as needed."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(1.0).alias("preference")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(0))
    numbered = running(sources, "all", [F.asc_nulls_last("source")], number=(F.sum, F.lit(1)))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    return mix(sized, targets(numbered.select("source", "source_size", weight.alias("weight"))))
