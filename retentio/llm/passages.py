"""Passages that stand in several documents, found with a sparse suffix array.

A full suffix array has an entry for every word of the corpus.  This one keeps
only the suffixes that begin with a minimiser: of each 25 successive runs of 26
words, the run with the lowest hash.  The choice depends on the words alone, so
a passage of 50 words or more has such a suffix in common wherever it stands.

Suffixes whose first words stand nowhere else are dropped.  The others are
sorted with up to 24 words before and after their run, and neighbours are
compared: their match is extended to the right and to the left, and counts if it
spans the required number of words.  Longer passages follow from the overlapping
matches of their suffixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from retentio.llm.tables import new_name, stored
from retentio.llm.words import HashedWords

LEAST_WORDS = 50
#: A suffix: the hash of its run, the words after and before it, and where it stands.
SUFFIX = pa.schema([("key", pa.int64()), ("after", pa.binary()), ("before", pa.binary()), ("doc_id", pa.int64()), ("at", pa.int32())])
MATCH = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("kept", pa.bool_())])


def _lowest(values: np.ndarray, width: int, of=np.minimum) -> np.ndarray:
    """The least (or greatest) of every ``width`` successive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = of(values[:-step], values[step:]), have + step
    return values


def minimisers(runs: np.ndarray, width: int) -> np.ndarray:
    """Where a value is the lowest of some ``width`` successive ones.  Of equal
    successive values (one word over and over) only the first counts."""
    if len(runs) < width:
        return np.empty(0, np.int64)
    lowest = _lowest(runs, width)
    edge = np.zeros(width - 1, runs.dtype)
    chosen = _lowest(np.concatenate([edge, lowest, edge]), width, np.maximum) == runs
    chosen[1:] &= runs[1:] != runs[:-1]
    return np.flatnonzero(chosen)


def _common(a: bytes, b: bytes) -> int:
    """How many 32-bit word hashes two contexts share before they first differ."""
    differing = int.from_bytes(a, "little") ^ int.from_bytes(b, "little")
    shortest = min(len(a), len(b)) // 4
    return min(shortest, ((differing & -differing).bit_length() - 1) // 32) if differing else shortest


class Neighbours:
    """Compares each sorted suffix with the one before, and with the smallest
    document that begins the present matches."""

    def __init__(self, least: int, run: int):
        self._least, self._run = least, run
        self.first = self._before = self._leader = self._opening = None

    def matches(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Both sides of every match, as rows of :data:`MATCH`."""
        for row in rows:
            matched = False
            for other in dict.fromkeys((self._leader, self._before)):
                if other is None or other[0] != row[0]:
                    continue
                right, left = _common(other[1], row[1]), _common(other[2], row[2])
                if left + self._run + right < self._least:
                    continue
                matched |= other is self._leader
                if other[3] != row[3]:
                    for one, two in ((other, row), (row, other)):
                        yield one[3], one[4] - left, one[4] + self._run + right - 1, one[3] < two[3]
            if not matched:
                self._opening = self._opening or self._leader
            if not matched or row[3] < self._leader[3]:
                self._leader = row
            self.first, self._before = self.first or row, row

    def edges(self) -> list[tuple]:
        """What the suffixes of other tasks are still to be compared with.

        The first matches may continue those of the task before, and the last ones
        may go on in the next: the smallest document of each is among these."""
        return [row for row in dict.fromkeys((self.first, self._opening, self._leader, self._before)) if row is not None]


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The documents that share a passage of at least ``least`` words with another.

    doc_id and ``passages``, an array of (first, last, kept): numbers of words,
    from 0, split at white space.  ``kept`` marks where the document is the one
    with the smallest id among those compared, so that removing all others
    leaves one copy.  Documents without such a passage, null and short texts
    have no row.
    """
    run, width = least // 2 + 1, least - least // 2
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, places = [np.empty(0, np.uint64)], [], [np.empty(0, np.int64)]
            for text in batch.column(1).to_pylist():
                runs = HashedWords((text or "").encode()).runs(run)
                chosen = minimisers(runs, width)
                keys.append(runs[chosen])
                counts.append(len(chosen))
                places.append(chosen)
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), np.array(counts, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids), pa.array(np.concatenate(places).astype(np.int32))],
                names=["key", "doc_id", "at"])

    sparse = stored(docs.where("doc_id is not null").mapInArrow(suffixes, "key long, doc_id long, at int"), "suffixes")
    # A table of its own, so that Spark can split a very frequent key in the join.
    repeated = stored(sparse.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").select("key"), "repeated_keys")
    wanted = sparse.join(repeated, "key").groupBy("doc_id").agg(F.sort_array(F.collect_list("at")).alias("at"))

    def with_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, text, places in zip(*batch.slice(k, 256).to_pydict().values(), strict=True):
                    words = HashedWords((text or "").encode())
                    runs, codes = words.runs(run).view(np.int64), words.runs(1).astype("<u4")
                    back = codes[::-1]
                    for at in places:
                        end = len(codes) - at
                        rows.append((int(runs[at]), codes[at + run : at + run + width - 1].tobytes(), back[end : end + width - 1].tobytes(), doc_id, at))
                yield _batch(rows, SUFFIX)

    suffix_array = stored(docs.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "at").mapInArrow(with_context, from_arrow_schema(SUFFIX)), "suffix_array")
    order = SUFFIX.names

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours = Neighbours(least, run)
        for batch in batches:
            found = dict.fromkeys(neighbours.matches(_rows(batch)))
            yield _batch([(*match, *[None] * 5) for match in found], both)
        yield _batch([(*[None] * 4, *edge) for edge in neighbours.edges()], both)

    both = pa.schema([*MATCH, *(field.with_name(f"edge_{field.name}") for field in SUFFIX)])
    matches = stored(suffix_array.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compared, from_arrow_schema(both)), "passage_matches")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours = Neighbours(least, run)
        for batch in batches:
            yield _batch(list(neighbours.matches(_rows(batch))), MATCH)

    # Four suffixes from each task at most.
    edges = matches.where("edge_key is not null").select(*(F.col(f"edge_{name}").alias(name) for name in SUFFIX.names))
    edges = edges.coalesce(1).sortWithinPartitions(*order).mapInArrow(across, from_arrow_schema(MATCH))
    matches = matches.where("edge_key is null").select(*MATCH.names).unionByName(edges)
    return matches.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first", "last", "kept"))).alias("passages"))


def covered(passages: list, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the (first, last) passages."""
    steps = np.zeros(n + 1, np.int64)
    for first, last in passages:
        steps[first] += 1
        steps[last + 1] -= 1
    return np.cumsum(steps[:-1]) > 0


def without_repeats(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the passages that another document keeps.

    All rows and columns stay; a text that was a copy as a whole becomes empty."""
    drop = new_name(docs, "drop")
    found = repeated_passages(docs, least).select(
        "doc_id", F.filter("passages", lambda p: ~p["kept"]).alias(drop)).where(F.size(drop) > 0)

    @F.pandas_udf("string")
    def cut(texts, passages):
        def rest(text: str | None, spans) -> str | None:
            if text is None or spans is None:
                return text
            data = text.encode()
            codes = np.frombuffer(data, np.uint8)
            blank = np.concatenate([[True], (codes == 32) | ((codes >= 9) & (codes <= 13)), [True]])
            starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
            gone = covered([(s["first"], s["last"]) for s in spans], len(starts))
            edge = np.diff(np.concatenate([[False], gone, [False]]).astype(int))
            kept, at = [], 0
            for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
                kept.append(data[at : starts[a]])
                at = ends[b - 1]
            return b"".join([*kept, data[at:]]).decode()

        return type(texts)([rest(t, p) for t, p in zip(texts, passages, strict=True)], index=texts.index, dtype=object)

    joined = docs.join(found.hint("shuffle_hash"), "doc_id", "left")
    return joined.withColumn("text", cut("text", drop)).select(*docs.columns)
