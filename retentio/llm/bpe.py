"""Byte-level BPE encoding and decoding of whole corpora.

The merges are replayed over many words at once instead of text by text.  All
distinct words of a batch lie in one long row of tokens.  An inverted index
leads from each possible merge to the positions where its pair stands; merges
are applied in rank order, and each one updates only the pairs that its new
token has with its two neighbours.  Texts are then put together from the
encoded words.

Words are cut by the split pattern of the vocabulary.  A piece never reaches
over a single space into the word before, so texts are looked up by the parts
between spaces, and the pattern runs only on parts not met before.  Texts with
runs of white space, where this does not hold, are cut by the pattern whole.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.words import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of parts of texts, and of words, that a process remembers at least.
MEMORY = 800_000
ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _first_of_equals(ordered: np.ndarray) -> np.ndarray:
    """Where a value begins that differs from the one before."""
    first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return first


class MergeReplay:
    """Encodes many words at once by a table of ranks.

    Tokens lie in arrays by position; ``size`` stands for the position after the last."""

    def __init__(self, ranks: dict[bytes, int]):
        self._single = np.array([ranks[bytes([code])] for code in range(256)])
        merges = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        ]
        self._pairs, self._ranks = np.array(sorted(merges) or [(-1, -1)]).T

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, which is also its rank; -1 for none."""
        pairs = left << 32 | right
        at = np.searchsorted(self._pairs, pairs).clip(max=len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._ranks[at], -1)

    def __call__(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        size = int(lengths.sum())
        ids = np.append(self._single[np.frombuffer(b"".join(words), np.uint8)], -1)
        word = np.append(np.repeat(np.arange(len(words)), lengths), -1)
        after, before = np.arange(1, size + 2).clip(max=size), np.arange(-1, size)
        before[0] = size
        rank = np.full(size + 1, -1)  # of the pair that begins at a position
        where: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def note(places: np.ndarray) -> None:
            """Rank the pairs that begin at ``places`` and add them to the index."""
            follower = after[places]
            rank[places] = found = np.where(word[places] == word[follower], self._merged(ids[places], ids[follower]), -1)
            made = np.flatnonzero(found >= 0)
            by_rank = made[np.argsort(found[made], kind="stable")]
            ranks, sorted_places = found[by_rank], places[by_rank]
            first = np.flatnonzero(_first_of_equals(ranks))
            starts = first.tolist()
            for merge, start, end in zip(ranks[first].tolist(), starts, [*starts[1:], len(ranks)]):
                if merge not in where:
                    where[merge] = []
                    heapq.heappush(order, merge)
                where[merge].append(sorted_places[start:end])

        note(np.arange(size))
        while order:
            merge = heapq.heappop(order)
            places = np.concatenate(where.pop(merge))
            places = places[rank[places] == merge]  # an earlier merge may have taken either token
            places.sort()
            places = places[_first_of_equals(places)]
            if not len(places):
                continue
            # A merge can bring up a lower rank in its word, so each word takes one at a time.
            again = ~_first_of_equals(word[places])
            if again.any():
                where[merge] = [places[again]]
                heapq.heappush(order, merge)
                places = places[~again]
            taken = after[places]
            ids[places], ids[taken], rank[taken] = merge, -1, -1
            after[places] = after[taken]
            before[after[taken]] = places
            left = before[places]
            note(np.concatenate([left[word[left] == word[places]], places]))
        standing = np.flatnonzero(ids[:size] >= 0)
        found = ids[standing].astype("<u4").tobytes()
        ends = (4 * np.searchsorted(standing, np.cumsum(lengths))).tolist()
        return [found[start:end] for start, end in zip([0, *ends], ends)]


class Remembered:
    """Keeps answers to strings as long as they are asked for.

    Once :data:`MEMORY` characters have come in, those not asked for since the last time are forgotten."""

    def __init__(self, answer: Callable[[list[str]], list[bytes | None]]):
        self._answer = answer
        self._recent: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}
        self._size = 0

    def __call__(self, strings: set[str]) -> dict[str, bytes | None]:
        """Answers to ``strings``, among others."""
        if self._size > MEMORY:
            self._older, self._recent, self._size = self._recent, {}, 0
        missing = strings.difference(self._recent)
        new = [string for string in missing if string not in self._older]
        self._recent.update((string, self._older[string]) for string in missing.difference(new))
        self._recent.update(zip(new, self._answer(new), strict=True))
        self._size += sum(map(len, missing))
        return self._recent


class TextEncoder:
    """Encodes texts as little-endian 32-bit ids, remembering their parts.

    ``encode_pieces`` turns strings, each made of whole pieces of the split
    pattern, into ids or the bytes of ids; it sees each frequent string once.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[Sequence[int] | bytes]]):
        self._encode = encode_pieces
        self._known = Remembered(self._after_space)

    def _after_space(self, parts: list[str]) -> list[bytes | None]:
        """The ids of each part with the space before it; None where the pattern may cut across its ends."""
        plain = [part for part in parts if part and not part[-1].isspace()]
        found = dict(zip(plain, self._as_bytes([" " + part for part in plain]), strict=True))
        return list(map(found.get, parts))

    def _as_bytes(self, strings: list[str]) -> list[bytes]:
        found = self._encode(strings) if strings else []
        return [ids if isinstance(ids, bytes) else np.array(ids, "<u4").tobytes() for ids in found]

    def __call__(self, texts: Sequence[str | None]) -> list[bytes]:
        parts, firsts = set(), []
        for text in texts:
            first, *rest = (text or "").split(" ")
            firsts.append(first)
            parts.update(rest)
        known = self._known(parts)
        encoded = []
        for text, first, ids in zip(texts, firsts, self._as_bytes(firsts), strict=True):
            found = list(map(known.__getitem__, (text or "").split(" ")[1:]))
            if None in found or first[-1:].isspace():
                encoded += self._as_bytes([text])
            else:
                encoded.append(ids + b"".join(found))
        return encoded


@functools.lru_cache(1)
def replaying(replay: MergeReplay) -> TextEncoder:
    """An encoder that cuts strings by :data:`SPLIT` and replays the merges on words that it doesn't remember.

    Kept per process: its memory of words serves later tasks."""
    pattern = regex.compile(SPLIT)
    known = Remembered(lambda words: replay([word.encode() for word in words]))

    def encode(strings: list[str]) -> list[bytes]:
        cut = [pattern.findall(string) for string in strings]
        ids = known({word for row in cut for word in row})
        return [b"".join(map(ids.__getitem__, row)) for row in cut]

    return TextEncoder(encode)


def encode(docs: DataFrame, ranks: dict[bytes, int], keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keys`` and ``ids``, the token ids of every whole text.

    One pass without a shuffle.  Null and empty texts have no ids.  Other
    columns are dropped, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(MergeReplay(ranks))
    rows = docs.select(*keys, F.col("text").alias("ids"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = replaying(shared.value)
        for batch in batches:
            for part, texts in slices(batch, batch.column(len(keys))):
                found = encoder(texts)
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], names=[*keys, "ids"])

    return rows.mapInArrow(encoded, rows.select(*keys, F.lit(None).cast("array<int>").alias("ids")).schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], output: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for, in column ``output``."""
    shared = encoded.sparkSession.sparkContext.broadcast(pa.array(sorted(ranks, key=ranks.get), pa.binary()))

    def some_bytes(ids: pa.Array) -> pa.Array:
        # The tokens of all rows lie one after another; a row's bytes end where its last token does.
        found = shared.value.take(ids.flatten())
        rows = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        ends = np.append(0, np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False), dtype=np.int32)).astype(np.int32)[rows]
        content = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), found.buffers()[2]])
        return pc.if_else(ids.is_valid(), content, None)

    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays([some_bytes(ids.slice(at, ROWS)) for at in range(0, max(len(ids), 1), ROWS)])

    return encoded.withColumn(output, bytes_of("ids"))
