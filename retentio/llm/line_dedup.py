"""Removal of lines that many documents share, reversible document by document.

The index keeps an exact table of references, one row for each line key and
document that holds it, with +1 when the document came and -1 when it was
deleted.  Keys that enough documents hold are its repeated lines; each has one
document that keeps it.  Cuckoo filters, one chain per shard of the key space,
hold the repeated keys only: unlike Bloom filters they can forget a key again
when deletions make it rare.

To clean documents, their references stream past the filter of their shard, so
that the many lines which are certainly not repeated go no further.  The few
that remain are settled by the exact table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm.tables import new_name

EDGE = b" \t\n\x0b\x0c\r"
SLOTS = 4
KICKS = 200
KEY = "hi long, lo long"


def line_key(line: bytes, least: int) -> bytes | None:
    """The key of a line (edges stripped, A-Z in lower case), or None if it
    has fewer than ``least`` code points."""
    key = line.strip(EDGE).lower()
    return None if len(key) < least or len(key) < 4 * least and len(key.decode("utf-8", "replace")) < least else key


class CuckooFilter:
    """A chain of cuckoo filters with 16-bit fingerprints; a full one gets a successor."""

    def __init__(self, data: bytes = b"", buckets: int = 1 << 12):
        self._buckets = buckets
        self._tables = [t.copy() for t in np.frombuffer(data, np.uint16).reshape(-1, buckets, SLOTS)]

    def __bytes__(self) -> bytes:
        return b"".join(table.tobytes() for table in self._tables)

    def _places(self, hi: np.ndarray, lo: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = ((hi.view(np.uint64) >> np.uint64(48)).astype(np.int64) | 1).astype(np.uint16)
        first = lo.view(np.uint64).astype(np.int64) & (self._buckets - 1)
        return mark, first, first ^ self._jump(mark)

    def _jump(self, mark):
        return (np.int64(0x5BD1E995) * mark >> 8) & (self._buckets - 1)

    def contains(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        """Which keys may be in the filter; never False for one that is."""
        mark, first, second = self._places(hi, lo)
        found = np.zeros(len(hi), bool)
        for table in self._tables:
            found |= (table[first] == mark[:, None]).any(1) | (table[second] == mark[:, None]).any(1)
        return found

    def insert(self, hi: np.ndarray, lo: np.ndarray) -> None:
        """Add keys that were not added before."""
        for mark, *places in zip(*self._places(hi, lo), strict=True):
            if not self._tables or not self._put(self._tables[-1], mark, places):
                self._tables.append(np.zeros((self._buckets, SLOTS), np.uint16))
                self._put(self._tables[-1], mark, places)

    def _put(self, table: np.ndarray, mark: np.uint16, places: list[int]) -> bool:
        moved = []
        for kick in range(KICKS):
            for place in places:
                if len(free := np.flatnonzero(table[place] == 0)):
                    table[place, free[0]] = mark
                    return True
            place, slot = places[-1], kick % SLOTS
            moved.append((place, slot, table[place, slot]))
            table[place, slot], mark = mark, table[place, slot]
            places = [place ^ int(self._jump(mark))]
        for place, slot, mark in reversed(moved):  # full: as it was before
            table[place, slot] = mark
        return False

    def delete(self, hi: np.ndarray, lo: np.ndarray) -> None:
        """Remove keys that were added."""
        for mark, *places in zip(*self._places(hi, lo), strict=True):
            hits = ((table, place, np.flatnonzero(table[place] == mark)) for table in self._tables for place in places)
            table, place, slots = next((hit for hit in hits if len(hit[2])), (None, None, None))
            if table is not None:
                table[place, slots[0]] = 0


class LineIndex:
    """The lines of a growing and shrinking set of documents.

    ``path``: a folder of its own in storage that all executors share.
    ``least_chars``, ``least_docs``: a line counts as repeated if its key has
    so many code points and so many documents hold it.  ``shards``: parts of
    the key space at first, which double whenever a part would hold more than
    ``shard_keys`` repeated lines on average; ``spread``: tasks that may share a shard when its lines are
    looked up, so that a very frequent line does not fill one task.
    """

    def __init__(self, spark: SparkSession, path: str, least_chars: int = 20, least_docs: int = 3,
                 shards: int = 64, spread: int = 8, shard_keys: int = 8192):
        self._spark, self._path, self._least_chars, self._least_docs = spark, path, least_chars, least_docs
        self._shards, self._spread, self._shard_keys, self._generation = shards, spread, shard_keys, 0

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/generation={self._generation}/{name}")

    def _references(self) -> DataFrame:
        """All changes so far."""
        return self._spark.read.parquet(*(f"{self._path}/generation={n}/references" for n in range(1, self._generation + 1)))

    def add(self, docs: DataFrame) -> None:
        """Take in documents whose ids the index does not hold."""
        least = self._least_chars

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, digests = [], []
                for doc_id, text in zip(*batch.to_pydict().values(), strict=True):
                    found = {line_key(line, least) for line in (text or "").encode().split(b"\n")} - {None}
                    digests += map(xxhash.xxh3_128_digest, found)
                    ids += [doc_id] * len(found)
                hi, lo = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hi), pa.array(lo)], names=["doc_id", "hi", "lo"])

        self._change(docs.select("doc_id", "text").mapInArrow(keys, f"doc_id long, {KEY}").withColumn("change", F.lit(1)))

    def delete(self, doc_ids: DataFrame) -> None:
        """Forget documents; lines that only they made frequent count as rare again."""
        held = self._references().groupBy("doc_id", "hi", "lo").agg(F.sum("change").alias("n")).where("n > 0")
        gone = held.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        self._change(gone.select("doc_id", "hi", "lo", F.lit(-1).alias("change")))

    def _change(self, references: DataFrame) -> None:
        new = f"{self._path}/generation={self._generation + 1}"
        references.write.parquet(f"{new}/references")
        before = self._read("repeated") if self._generation else None
        old_filters = self._read("filters") if self._generation else None
        self._generation += 1
        every = self._references()
        if self._generation > 1:
            every = every.groupBy("hi", "lo", "doc_id").agg(F.sum("change").alias("change")).where("change > 0")
        (every.groupBy("hi", "lo").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keep_id"))
         .where(F.col("n_docs") >= self._least_docs).write.parquet(f"{new}/repeated"))
        n_repeated, enough = self._read("repeated").count(), self._shards
        while n_repeated > enough * self._shard_keys:
            enough *= 2
        if enough > self._shards:  # All filters are made anew.
            self._shards, before, old_filters = enough, None, None
        changed = self._read("repeated").select("hi", "lo", F.lit(1).alias("step"))
        if before is not None:
            both = changed.unionByName(before.select("hi", "lo", F.lit(-1).alias("step")))
            changed = both.groupBy("hi", "lo").agg(F.sum("step").cast("int").alias("step")).where("step <> 0")
        changed = changed.withColumn("shard", F.pmod("hi", F.lit(self._shards)).cast("int"))
        filters = old_filters
        if filters is None:
            filters = self._spark.createDataFrame([], "shard int, content binary")

        def updated(old: pd.DataFrame, steps: pd.DataFrame) -> pd.DataFrame:
            known = CuckooFilter(bytes(old.content[0]) if len(old) else b"")
            for step, act in ((-1, known.delete), (1, known.insert)):
                some = steps[steps.step == step].sort_values(["hi", "lo"])
                act(some.hi.to_numpy(np.int64), some.lo.to_numpy(np.int64))
            return pd.DataFrame({"shard": [int((old if len(old) else steps).shard.iloc[0])], "content": [bytes(known)]})

        (filters.groupBy("shard").cogroup(changed.groupBy("shard"))
         .applyInPandas(updated, "shard int, content binary").write.parquet(f"{new}/filters"))

    def dropped(self) -> DataFrame:
        """doc_id and key of every line that another document keeps."""
        shard, part = F.pmod("hi", F.lit(self._shards)).cast("int"), F.pmod(F.xxhash64("doc_id"), F.lit(self._spread)).cast("int")
        none = F.lit(None)
        lines = self._references().select(
            shard.alias("shard"), part.alias("part"), none.cast("binary").alias("content"), "doc_id", "hi", "lo", "change")
        filters = self._read("filters").select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(self._spread - 1))).alias("part"), "content",
            *(none.cast("long").alias(c) for c in ("doc_id", "hi", "lo")), F.lit(0).alias("change"))
        # In each part of a shard its filter comes first, then the lines stream past it.
        stream = filters.unionByName(lines).repartition("shard", "part").sortWithinPartitions(
            "shard", "part", F.col("content").isNull())

        def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, known = None, CuckooFilter()
            for batch in batches:
                shards = batch.column(0).to_numpy() * 65536 + batch.column(1).to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
                for a, b in zip(cuts, cuts[1:]):
                    if a == b:
                        continue
                    if shards[a] != current:
                        current, known = shards[a], CuckooFilter()
                    if batch.column(2)[int(a)].is_valid:
                        known = CuckooFilter(batch.column(2)[int(a)].as_py())
                        a += 1
                    rows = batch.slice(a, b - a).select(["doc_id", "hi", "lo", "change"])
                    hits = known.contains(rows.column(1).to_numpy(), rows.column(2).to_numpy()) if len(rows) else []
                    if any(hits):
                        yield rows.filter(pa.array(hits))

        hits = stream.mapInArrow(passed, f"doc_id long, {KEY}, change int")
        if self._generation > 1:
            hits = hits.groupBy("doc_id", "hi", "lo").agg(F.sum("change").alias("change")).where("change > 0")
        return (hits.join(self._read("repeated"), ["hi", "lo"]).where("doc_id <> keep_id").select("doc_id", "hi", "lo"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs``, which the index holds, without the lines that other
        documents keep, and with ``n_lines`` (before) and ``n_dropped``.

        Of the documents with a repeated line, the one with the greatest
        doc_id keeps it, however often the line stands there.  A null text
        counts as one empty line and becomes an empty text.
        """
        keys = new_name(docs, "gone")
        gone = self.dropped().groupBy("doc_id").agg(F.collect_list(F.struct("hi", "lo")).alias(keys))
        rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
        joined = docs.select(*rest).join(gone.hint("shuffle_hash"), "doc_id", "left").select(*rest, keys)
        least = self._least_chars

        def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, before, dropped = [], [], []
                at = rest.index("text")
                for text, keys in zip(batch.column(at).to_pylist(), batch.column(len(rest)).to_pylist(), strict=True):
                    lines = kept = (text or "").split("\n")
                    if keys:
                        drop = {np.array([k["hi"], k["lo"]], np.int64).tobytes() for k in keys}
                        kept = [x for x in lines if (key := line_key(x.encode(), least)) is None or xxhash.xxh3_128_digest(key) not in drop]
                    texts.append("\n".join(kept))
                    before.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                columns = list(batch.columns[:-1])
                columns[at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                                                 names=[*rest, "n_lines", "n_dropped"])

        schema = docs.select(*rest, F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
        for field in schema:
            field.nullable = True
        return joined.mapInArrow(without, schema)
