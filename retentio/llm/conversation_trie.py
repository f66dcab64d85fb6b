"""The prefix trie of conversations: which openings they share.

A conversation is cut into blocks of a few turns.  A block is known by the
digest of everything up to its end, so conversations are first grouped by block
digests: one group stands for all its copies from then on.  Where all groups
that follow a block are one, its turns form a chain of nodes as they are.  Only
where siblings diverge are the groups taken apart and counted turn by turn.

What a node tells about its whole subtree is a sum over the conversations that
pass through it, so no level has to wait for the one below:

* Every node belongs to the smallest conversation through it.  A conversation
  therefore owns the last part of its path, or nothing.
* The text below a node, counted once per node, is what its conversations own.
* Childless nodes are counted by their owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.running import running
from retentio.llm.tables import stored

#: Turns in a block.
BLOCK = 4
#: Ids whose text is joined before it is sent on.
IDS = 50_000


def _digest(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _root() -> Column:
    """The start of every conversation."""
    return _digest(F.lit(0).cast("long"), F.lit(0).cast("long"))


def _steps(turns: DataFrame) -> DataFrame:
    """conv_id, depth, size and, for each turn, the digests (128 bits) of all before it and of all up to it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"))
    placed = running(content, "conv_id", [F.asc_nulls_first("turn"), "a", "b"], depth=(F.sum, F.lit(1)))
    # The digests of numbered turns can be combined in any order.
    own_a, own_b = F.xxhash64("depth", "a"), F.xxhash64("depth", "b")
    ends = running(placed.select("conv_id", "depth", "size", own_a.alias("own_a"), own_b.alias("own_b")), "conv_id", ["depth"],
                   a=(F.bit_xor, F.col("own_a")), b=(F.bit_xor, F.col("own_b")), length=(F.sum, F.col("size")))
    before = _digest(F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b")))
    return ends.select("conv_id", "depth", "size", "length", before.alias("parent"), _digest(F.col("a"), F.col("b")).alias("node"))


def _by_node(blocks: DataFrame, *values: Column) -> DataFrame:
    """Every node but the root, with ``values``, columns of ``blocks``, summed over its conversations.

    ``owner`` is the smallest of them, and ``before`` its value of that name."""
    names = [f"value_{k}" for k in range(len(values))]
    groups = stored(blocks.groupBy("start", "end").agg(
        F.any_value("steps").alias("steps"), F.min(F.struct("conv_id", "before")).alias("owner"),
        *(F.sum(value).alias(name) for name, value in zip(names, values, strict=True))), "block_groups")
    ways = stored(groups.where(F.col("start") != _root()).groupBy("start").agg(F.count(F.lit(1)).alias("ways")).where("ways = 1"), "chains")
    chained = groups.join(ways, "start", "left").select(
        F.explode("steps").alias("step"), "owner", *names, F.col("ways").isNotNull().alias("chain")).select("step.*", "owner", *names, "chain")
    apart = chained.where("not chain").groupBy("node").agg(
        *(F.any_value(c).alias(c) for c in ("depth", "size", "length", "parent")), F.min("owner").alias("owner"),
        *(F.sum(name).alias(name) for name in names))
    return apart.unionByName(chained.where("chain").select(*apart.columns))


def _joined_ids(members: DataFrame) -> DataFrame:
    """``node`` and ``digest``, the SHA-256 of its conv_ids, ascending and joined by commas.

    Ids become text in tasks that each take a range; what remains for one task
    per node is to read long pieces of text one after the other."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            ids: list[str] = []
            last = None
            for a, b, conv_id in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if (a, b) != last or len(ids) == IDS:
                    ids, last = [], (a, b)
                    found.append((a, b, conv_id, ids))
                ids.append(str(conv_id))
            columns = list(zip(*((a, b, first, ",".join(ids)) for a, b, first, ids in found), strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                names=["a", "b", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hashed = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3)), strict=True):
                if (a, b) == last:
                    hashed.update(b",")
                else:
                    if last:
                        found.append((*last, hashed.hexdigest()))
                    last, hashed = (a, b), hashlib.sha256()
                hashed.update(ids.encode())
            if found:
                yield pa.RecordBatch.from_pylist([dict(a=a, b=b, digest=d) for a, b, d in found])
        if last:
            yield pa.RecordBatch.from_pylist([dict(a=last[0], b=last[1], digest=hashed.hexdigest())])

    order = ["a", "b", "conv_id"]
    text = members.select("node.a", "node.b", "conv_id").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pieces, "a long, b long, first long, ids string")
    found = text.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digests, "a long, b long, digest string")
    return found.select(_digest(F.col("a"), F.col("b")).alias("node"), "digest")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text.  They are ordered by turn, null
    first; equal turns by a hash of their content.  A null role or text is the
    empty one.  Turns without a conv_id are left out.  ``conversations``
    (conv_id) adds conversations that have no turns.  Without any conversation
    there is no row.

    Columns: conv_id (the smallest that begins so; with depth it names the node),
    depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes from
    here on), saved_tokens (code points that need not be repeated from here on:
    each node's text times its conversations but one) and ends_sha256 (of the ids
    of conversations that end here, ascending and joined by commas).
    """
    steps = stored(_steps(turns), "conversation_steps")
    last = steps.groupBy("conv_id").agg(F.max("length").alias("total"), F.max_by("node", "depth").alias("end"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        last = last.join(ids, "conv_id", "full").withColumn("total", F.coalesce("total", F.lit(0))).withColumn("end", F.coalesce("end", _root()))
    last = stored(last, "conversations")
    blocks = stored(steps.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block")).agg(
        F.min_by("parent", "depth").alias("start"), F.max_by("node", "depth").alias("end"),
        F.collect_list(F.struct("depth", "size", "length", "parent", "node")).alias("steps")), "conversation_blocks")

    # First the owners of all nodes and the number of their children ...
    nodes = stored(_by_node(blocks.withColumn("before", F.lit(0)), F.lit(1)).select(
        "node", "parent", "size", F.col("owner.conv_id").alias("owner"), F.col("value_0").alias("n_convs")), "nodes")
    children = stored(nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")), "children")
    owned = nodes.join(children, "node", "left").groupBy(F.col("owner").alias("conv_id")).agg(
        F.sum("size").alias("owned"), F.count_if(F.col("n_children").isNull()).alias("leaves"))
    # ... then what the conversations of each node own.
    values = stored(last.join(owned, "conv_id", "left").select(
        "conv_id", "total", F.coalesce("owned", F.lit(0)).alias("owned"), F.coalesce("leaves", F.lit(0)).alias("leaves")), "owned_parts")
    sums = _by_node(blocks.join(values, "conv_id").withColumn("before", F.col("total") - F.col("owned")),
                    F.lit(1), F.col("total"), F.col("owned"), F.col("leaves"))
    above = F.col("length") - F.col("size")
    repeated = F.col("value_1") - F.col("value_0") * above
    once = F.col("value_2") - (above - F.col("owner.before"))
    inner = sums.select("node", "parent", "depth", F.col("owner.conv_id").alias("conv_id"), F.col("value_0").alias("n_convs"),
                        F.col("value_3").alias("n_leaves"), (repeated - once).alias("saved_tokens"))
    top = values.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("leaves").alias("leaves"),
                     (F.sum("total") - F.sum("owned")).alias("saved_tokens")).where("n_convs > 0")
    top = top.select(_root().alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"), F.lit(0).alias("depth"), "conv_id", "n_convs",
                     F.greatest("leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")
    tree = stored(inner.unionByName(top), "trie")

    first = top.select(F.col("conv_id").alias("first_id"))  # one row
    parents = tree.where("depth > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_id"))
    named = (tree.where("depth <= 1").crossJoin(F.broadcast(first)).withColumn("parent_id", F.when(F.col("depth") == 1, F.col("first_id"))).drop("first_id")
             .unionByName(tree.where("depth > 1").join(parents, "parent")))
    ends = _joined_ids(last.select(F.col("end").alias("node"), "conv_id"))
    return named.join(children, "node", "left").join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long"), F.col("parent_id").alias("parent_conv_id"), F.col("n_convs").cast("long"),
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("n_leaves").cast("long"), F.col("saved_tokens").cast("long"),
        F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
