"""Near-duplicate documents: an exact join by the Jaccard distance of word n-grams.

The distance (1 less the share of common n-grams) is a metric, so what is known
about a few pivots settles most other pairs by the triangle inequality:

1. Documents with equal sets become one.
2. Regions: two documents within the distance must share one of their first
   n-grams in any fixed order, so each such n-gram is a region.  The order puts
   frequent n-grams last, which keeps unrelated documents out of each other's
   regions; it is free to choose and never costs a link.
3. Regions of a few documents are compared pair by pair, where size and the
   n-gram's place in both orders leave a link possible.
4. The most typical document of a larger region is its pivot, and all others are
   compared with it.  Whoever lies within the limit is linked to it, and the
   members linked to one pivot need no comparison among themselves.
5. The others become pivots in turn, in very large regions a part of them at a
   time.  They are compared with members outside their component where the
   triangle inequality leaves a link possible: where the distances to the first
   pivot differ by no more than the limit.

Each set has a sketch: for each of some hundred groups of n-grams, whether it
holds an odd number of them.  Two sets differ in at least as many n-grams as
their sketches in bits, which gives a least distance.  Texts are read again
only for pairs whose least distance is within the limit.

The links found lead to the same components as all links would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.components import components
from retentio.llm.tables import discard, stored
from retentio.llm.words import HashedWords, distinct, slices

#: N-grams are counted by 2**COUNTER_BITS counters, each for all hashes that begin with the same bits.
COUNTER_BITS, PARTS = 21, 64
#: Comparisons with one pivot that share a task.
SHARE = 4000
#: Regions up to this size are settled pair by pair.
SMALL = 8
#: New pivots of a larger region at first; four times as many each further time.
PIVOTS = 4096
#: The columns of a sketch, 64 bits each.
SKETCH = [f"bits_{k}" for k in range(8)]
#: For a join that needs few of many texts: a Bloom filter drops the others before the shuffle, and no text is sorted.
FEW_OF_MANY = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.join.preferSortMergeJoin": "false",
}


def shingles(text: str | None, n: int) -> np.ndarray:
    """The sorted hashes of the distinct runs of ``n`` words, A-Z in lower case.

    A text of fewer words has one, the whole; a text without words has none."""
    words = HashedWords((text or "").encode().lower())
    return distinct(words.runs(min(n, max(len(words), 1)))) if len(words) else np.empty(0, np.uint64)


def _digest(found: np.ndarray) -> int:
    """One number for a set of hashes: equal sets only share it (64 bits)."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _sketch(found: np.ndarray) -> np.ndarray:
    """A bit for each group of hashes that end alike: whether the set holds an odd number of them."""
    groups = 64 * len(SKETCH)
    held = np.bincount((found % np.uint64(groups)).astype(np.int64), minlength=groups)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def _least_distance() -> Column:
    """The least distance that two sets can have by their sizes and sketches, whose columns end in _1 and _2."""
    bits = sum((F.bit_count(F.col(f"{c}_1").bitwiseXOR(F.col(f"{c}_2"))) for c in SKETCH), F.lit(0))
    differ = F.greatest(bits.cast("long"), F.abs(F.col("size_1") - F.col("size_2")))
    return 2 * differ / (F.col("size_1") + F.col("size_2") + differ)


def _sets(docs: DataFrame, n: int) -> tuple[DataFrame, np.ndarray]:
    """doc_id, node (the digest of its set), size and sketch; and how often n-grams occur in all documents, by counter."""
    names = ["doc_id", "node", "size", *SKETCH, "part", "counts"]

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for part, texts in (some for batch in batches for some in slices(batch, batch.column(1))):
            sets = [shingles(text, n) for text in texts]
            places = np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)
            np.add.at(counts, places.astype(np.int64), 1)
            sketches = np.array([_sketch(s) for s in sets]).T
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([_digest(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 *map(pa.array, sketches), pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names=names)
        if counts.any():
            # A task counts few n-grams twice: small numbers, which take little space once compressed.
            parts = [part.clip(max=65535).astype("<u2").tobytes() for part in np.split(counts, PARTS)]
            nothing = [pa.nulls(PARTS, pa.int64())] * (len(names) - 2)
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(PARTS), pa.int32()), pa.array(parts)], names=names)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, "<u2").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([s.clip(max=(1 << 32) - 1).astype("<u4").tobytes() for s in sums.values()], pa.binary())],
            names=["part", "counts"])

    found = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        summarised, ", ".join(f"{name} long" for name in names[:-2]) + ", part int, counts binary"), "ngram_sets")
    totals = found.where("part is not null").select("part", "counts").repartition("part").mapInArrow(summed, "part int, counts binary")
    frequency = np.zeros((PARTS, (1 << COUNTER_BITS) // PARTS), np.uint32)
    for part, counts in totals.collect():  # 4 * 2**COUNTER_BITS bytes at most
        frequency[part] = np.frombuffer(counts, "<u4")
    return found.where("part is null").drop("part", "counts"), frequency.ravel()


def _regions(docs: DataFrame, n: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """region, node, size and at, the number of the node's n-grams before this one."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in (some for batch in batches for some in slices(batch, batch.column(0))):
            regions, nodes, lengths, sizes = [], [], [], []
            for text in texts:
                found = shingles(text, n)
                if not len(found):
                    continue
                often = shared.value[found >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64)
                needed = -(-percent * len(found) // 100)
                # Rare n-grams first, equally frequent ones by their hash: the count stands before the place.
                order = np.sort(often << np.uint64(32) | np.arange(len(found), dtype=np.uint64))
                first = found[order[: len(found) - needed + 1] & np.uint64(0xFFFFFFFF)]
                regions.append(first)
                lengths.append(len(first))
                nodes.append(_digest(found))
                sizes.append(len(found))
            if regions:
                columns = [np.concatenate(regions).view(np.int64), np.repeat(np.array(nodes, np.int64), lengths),
                           np.repeat(np.array(sizes, np.int32), lengths), np.concatenate([np.arange(x, dtype=np.int32) for x in lengths])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["region", "node", "size", "at"])

    return docs.select("text").mapInArrow(first_grams, "region long, node long, size int, at int")


def _shared(regions: DataFrame) -> DataFrame:
    """The members of regions with more than one set, and ``left``, the rows of their region.

    Most regions have one set only; a window finds the others in one shuffle."""
    whole = Window.partitionBy("region")
    counted = regions.select(
        "*", F.count(F.lit(1)).over(whole).alias("left"), F.max("node").over(whole).alias("a"), F.min("node").over(whole).alias("b"))
    return counted.where("a <> b").drop("a", "b").distinct()


def _texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``wanted``, a stored table with doc_id and size, with the texts; to be planned with :data:`FEW_OF_MANY`."""
    # Spark only makes a Bloom filter from a table that a comparison may have narrowed down.
    return docs.select("doc_id", "text").join(wanted.where("size > 0"), "doc_id")


def _measured(pairs: DataFrame, docs: DataFrame, one_of: DataFrame, n: int) -> DataFrame:
    """``pairs`` (pivot, node) with ``common``, the size of the intersection, and both sizes.

    Sets are made again from the text of one document each, for the nodes in
    ``pairs`` only, and go straight to where they are compared.  Each pivot's set
    comes first in a task, and those of its partners stream past it; pivots with
    many partners are repeated for several tasks."""
    many = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / SHARE).cast("int").alias("shares"))
    part = F.pmod(F.xxhash64("node"), F.col("shares")).cast("int")
    partners = pairs.join(many, "pivot").select("pivot", part.alias("part"), "node")
    own = many.select("pivot", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("part"), F.col("pivot").alias("node"))
    places = own.unionByName(partners).groupBy("node").agg(F.collect_list(F.struct("pivot", "part")).alias("places"))
    wanted = stored(one_of.join(places, "node"), "wanted")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in (some for batch in batches for some in slices(batch, batch.column(2))):
            sets = [shingles(text, n).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(sets, pa.binary())], names=["places", "node", "grams"])

    sets = _texts_of(wanted, docs).select("places", "node", "text").mapInArrow(
        hashed, "places array<struct<pivot: long, part: int>>, node long, grams binary")
    stream = sets.select(F.explode("places").alias("place"), "node", "grams").select("place.*", "node", "grams").repartition(
        "pivot", "part").sortWithinPartitions("pivot", "part", F.col("node") != F.col("pivot"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, None
        for batch in batches:
            found = []
            for pivot, node, grams in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
                grams = np.frombuffer(grams.as_buffer(), np.uint64)
                if pivot == node:
                    centre, own = pivot, grams.copy()  # so that its batch can go
                    continue
                assert pivot == centre, "a pivot precedes its partners"
                at = np.searchsorted(own, grams).clip(max=len(own) - 1)
                found.append((pivot, node, int((own[at] == grams).sum()), len(own) + len(grams)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["pivot", "node", "common", "both"])

    measured = stored(stream.mapInArrow(compared, "pivot long, node long, common long, both long"), "distances", FEW_OF_MANY)
    discard(wanted)
    return measured


def _two(members: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The members twice, with _1 and _2 behind the names of their columns."""
    return tuple(members.select("region", *(F.col(c).alias(f"{c}_{k}") for c in columns)) for k in (1, 2))


def _possible(percent: int) -> Column:
    """Whether two members of a region may be linked if the region is the first
    n-gram that they have in common: enough n-grams must follow it in both."""
    after = F.least(F.col("size_1") - F.col("at_1"), F.col("size_2") - F.col("at_2"))
    return after * (100 + percent) >= (F.col("size_1") + F.col("size_2")) * percent


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    Two documents are linked if they have at least ``percent`` % of all their
    distinct ``n``-word shingles in common.  component_id is the smallest
    doc_id that links lead to, the document's own included.  Null and empty
    texts and texts of white space have no shingles and no links.
    """
    limit = 1 - percent / 100 + 1e-9
    found, frequency = _sets(docs, n)
    one_of = stored(found.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.max(c).alias(c) for c in ("size", *SKETCH))), "one_of")
    shared = stored(_shared(_regions(docs, n, percent, frequency)), "region_members")

    def bounded(pairs: DataFrame) -> DataFrame:
        """``pairs`` (pivot, node, and whether to compare them) with their least distance; compared are only those within the limit."""
        for k, name in ((1, "pivot"), (2, "node")):
            pairs = pairs.join(one_of.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{k}") for c in ("size", *SKETCH))), name)
        pairs = pairs.select("pivot", "node", "compare", _least_distance().alias("least"))
        return stored(pairs.withColumn("compare", F.col("compare") & (F.col("least") <= limit)), "pairs")

    def measured(pairs: DataFrame) -> DataFrame:
        return _measured(pairs.where("compare").select("pivot", "node"), docs, one_of, n)

    near = F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent
    one, two = _two(shared.where(F.col("left") <= SMALL), "node", "size", "at")
    close = one.join(two, "region").where((F.col("node_1") < F.col("node_2")) & _possible(percent)).select(
        F.col("node_1").alias("pivot"), F.col("node_2").alias("node"), F.lit(True).alias("compare"))
    whole = Window.partitionBy("region")
    first = F.min(F.struct("at", "node", "size")).over(whole).alias("first")
    members = shared.where(F.col("left") > SMALL).select("region", "node", "size", "at", first).select(
        "region", F.col("first.node").alias("pivot"), "node", "size", "at", F.col("first.size").alias("size_1"), F.col("first.at").alias("at_1"),
        F.col("size").alias("size_2"), F.col("at").alias("at_2")).where("node <> pivot")
    others = members.select("pivot", "node", _possible(percent).alias("compare"))
    pairs = bounded(others.unionByName(close).groupBy("pivot", "node").agg(F.max("compare").alias("compare")))
    distances = measured(pairs)
    known = components(distances.where(near).select("pivot", "node"))
    # The distance to the pivot lies between low and high.
    distance = 1 - F.col("common") / (F.col("both") - F.col("common"))
    spans = pairs.join(distances, ["pivot", "node"], "left").select(
        "pivot", "node", F.coalesce(distance, "least").alias("low"), F.coalesce(distance, F.lit(1.0)).alias("high"))
    members = members.select("region", "pivot", "node", "size", "at").join(spans, ["pivot", "node"])
    level, sources = 0, (shared, pairs, distances)
    while True:
        # Left are the members outside the component of their region's first pivot, and those of it within their reach.
        home = known.select(F.col("node").alias("pivot"), F.col("root").alias("home"))
        placed = (members.join(known, "node", "left").withColumn("root", F.coalesce("root", "node"))
                  .join(home, "pivot", "left").withColumn("outside", F.col("root") != F.coalesce("home", "pivot")).drop("home"))
        reach = placed.select("*", F.min(F.when(F.col("outside"), F.col("low"))).over(whole).alias("from"),
                              F.max(F.when(F.col("outside"), F.col("high"))).over(whole).alias("to"))
        rest = reach.where(F.col("outside") | ((F.col("high") >= F.col("from") - limit) & (F.col("low") <= F.col("to") + limit)))
        rest = rest.drop("from", "to").select("*", F.count(F.lit(1)).over(whole).alias("left"), F.min("root").over(whole).alias("a"),
                                              F.max("root").over(whole).alias("b")).where("a <> b").drop("a", "b")
        # New pivots come from outside.  Their choice follows from the node, so that regions with the same members choose alike.
        share = F.greatest(F.lit(1), F.pow(2, F.ceil(F.log2(F.col("left") / (PIVOTS * 4**level))))).cast("long")
        rest = stored(rest.withColumn("share", share).withColumn("chosen", F.col("outside") & (F.pmod("node", "share") == 0))
                      .drop("left", "outside"), "rest")
        discard(*sources)
        sources = (rest,)
        one, two = _two(rest, "node", "size", "at", "low", "high", "root", "chosen")
        pairs = one.where("chosen_1").join(two, "region").where(
            (F.col("root_1") != F.col("root_2")) & (~F.col("chosen_2") | (F.col("node_1") < F.col("node_2"))) & _possible(percent)
            & (F.col("low_1") - F.col("high_2") <= limit) & (F.col("low_2") - F.col("high_1") <= limit))
        pairs = bounded(pairs.select(F.col("node_1").alias("pivot"), F.col("node_2").alias("node"), F.lit(True).alias("compare")).distinct())
        if not pairs.where("compare").isEmpty():
            links = measured(pairs).where(near).select(F.col("pivot").alias("node"), F.col("node").alias("root"))
            known = components(known.unionByName(links))
        discard(pairs)
        # A region whose members outside were all chosen is done.
        members = rest.where("share > 1 and not chosen").select("region", "pivot", "node", "size", "at", "low", "high")
        if members.isEmpty():
            break
        level += 1
    # Sets stand for documents: the smallest id of a component's sets is its name.
    of_set = one_of.join(known, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    names = of_set.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = of_set.join(names, "root").select("node", "component_id")
    return found.join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce(F.when(F.col("size") > 0, F.col("component_id")), "doc_id").alias("component_id"))
