"""Packing of tokenised documents into training sequences of fixed length.

Documents are placed by the sum-of-squares rule: of all open sequences with
room, take that which leaves the smallest sum, over the sizes of remaining
gaps, of the squared number of sequences with such a gap.  This keeps many
different gaps on offer, so that later documents fill sequences exactly.  A new
sequence is opened only where no open one has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.bpe import ROWS, SPLIT
from retentio.llm.tables import stored

LENGTH = 1024
END_OF_TEXT = 2
GROUP = 100_000


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], length: int = LENGTH, end: int = END_OF_TEXT) -> DataFrame:
    """Every whole text of ``docs`` as token ids, cut into pieces.

    ``ranks`` is the vocabulary of a byte-level BPE tokenizer.  A document is
    its text's ids and the id ``end``; null texts count as empty.  Only
    documents longer than ``length`` are cut, into pieces of ``length`` after
    a first one that takes what is left over.  Columns: doc_id, piece, start
    (ids before it), length, ids (little-endian unsigned 32-bit integers).
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS).to_pydict()
                pieces = []
                for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                    ids = known.encode_to_numpy(text or "").astype("<u4").tobytes() + last
                    total = len(ids) // 4
                    starts = [0, *range((total - 1) % length + 1, total, length)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                        pieces.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
                columns = zip(*pieces, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class SumOfSquares:
    """Open sequences by the size of their gap."""

    def __init__(self, length: int):
        self._length = length
        self._counts = np.zeros(length + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(length + 1)]
        self._made = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``size``, and where in it."""
        counts, length = self._counts, self._length
        # What the sum of squares changes by, less 2, when a gap of size, size + 1, ... is used.
        change = 2 * (counts[: length - size + 1] - counts[size:])
        change[0] -= 1  # an exact fit opens no other gap
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = np.iinfo(np.int64).max - 1  # a new sequence only where no open one has room
        gap = size + int(change.argmin())
        if gap == length:
            sequence, self._made = self._made, self._made + 1
        else:
            sequence = self._open[gap].pop()
            counts[gap] -= 1
        if gap > size:
            self._open[gap - size].append(sequence)
            counts[gap - size] += 1
        return sequence, length - gap


def pack(pieces: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    ``pieces`` holds at least doc_id, piece and length (1 to ``length``) and
    should be a stored table, as it is read twice.  Pieces are dealt by hash
    into groups of about ``group``, which are packed side by side, longest
    piece first; each group leaves a few sequences unfilled, so larger groups
    pack slightly better.  All rows and other columns are kept.
    """
    groups = max(1, -(-pieces.count() // group))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).withColumn("offset", F.lit(0).cast("long"))
    ordered = dealt.repartition(groups, "sequence_id").sortWithinPartitions(
        "sequence_id", F.desc("length"), "doc_id", "piece")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, packer = None, None
        for batch in batches:
            names = batch.schema.names
            found = []
            for number, size in zip(batch.column(names.index("sequence_id")).to_pylist(),
                                    batch.column(names.index("length")).to_pylist(), strict=True):
                if number != current:
                    current, packer = number, SumOfSquares(length)
                sequence, offset = packer.place(size)
                found.append(((number << 40) + sequence, offset))
            ids, offsets = np.array(found, np.int64).reshape(-1, 2).T
            yield batch.set_column(names.index("sequence_id"), "sequence_id", pa.array(ids)).set_column(
                names.index("offset"), "offset", pa.array(offsets))

    return ordered.mapInArrow(placed, dealt.schema)


def packed_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The pieces of all documents with their ids and their places.

    Only the lengths of the pieces are sorted and placed; the ids follow by the number of their row."""
    pieces = stored(token_pieces(docs, ranks).withColumn("row", F.monotonically_increasing_id()), "token_pieces")
    places = stored(pack(pieces.select("row", "doc_id", "piece", "length")).select("row", "sequence_id", "offset"), "places")
    return pieces.join(places.hint("shuffle_hash"), "row").drop("row")
