"""Phrases whose words stand together more often than by chance.

Phrases are counted by weighted acyclic automata.  A state is a phrase, an arc
leads to the phrase with one more word, and the weight of a state is how often
its phrase occurs.  In sorted order every phrase follows the one it extends, so
an automaton is built in one pass over the sorted phrases of a block of text,
and each state is kept as its depth, last word and weight.  Automata are cut by
the first two words of their phrases; those that hold the same range are united
and their weights added.  The parts of a phrase are then looked up in the
automata of all ranges.

A phrase can only be frequent if all its shorter runs of words are.  Words, pairs
and triples are therefore counted first, and phrases are formed only where all of
theirs may be frequent.  The test is a table of bits by hash: it lets some rare runs through,
which are counted and dropped later, and never stops a frequent one.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.tables import stored
from retentio.llm.words import mixed

LONGEST = 5
LEAST = 100
#: Runs of up to so many words are counted before phrases are formed.
COUNTED_FIRST = 3
#: Bytes of text that are counted at a time.
BLOCK = 2_000_000
#: The table of bits has up to 2**MOST_BITS bits (64 MB), whatever the size of the corpus.
LEAST_BITS, MOST_BITS = 20, 29
#: Different phrases that a task counts before it sends their automata on.
PHRASES = 200_000
#: Frequent pairs whose phrases are united in one task.
PAIRS = 1000

#: Line ends and sentence marks divide a text into pieces; tabs divide words like spaces.
_SIGNS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")

#: An automaton with the language and the range that it covers.
SHARD = pa.schema({"lang": pa.string(), "part": pa.int64(), "depths": pa.binary(), "words": pa.binary(), "weights": pa.binary()})
#: Words of a phrase, and how often it occurs.
Counted = tuple[tuple[bytes, ...], int]


class Words:
    """The words of a block of text of one language, with hashes of runs of them."""

    def __init__(self, lang: str, data: bytes):
        self._data = data
        codes = np.frombuffer(data, np.uint8)
        inside = np.concatenate([[False], (codes != 32) & (codes != 10), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self._starts, self._ends = edges[::2], edges[1::2]
        self._pieces = np.cumsum(codes == 10, dtype=np.int32)[self._starts]
        place = np.zeros(len(codes), np.int64)
        place[self._starts] = self._starts
        offset = (np.arange(len(codes)) - np.maximum.accumulate(place)).astype(np.uint64)
        values = np.where(inside[1:-1], mixed(codes + (offset << np.uint64(8)) + np.uint64(1)), np.uint64(0))
        seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        self._hashes = mixed(np.add.reduceat(values, self._starts) ^ seed) if len(self._starts) else np.empty(0, np.uint64)

    def runs(self, n: int) -> np.ndarray:
        """The hash of every run of ``n`` words, by its first word; runs may cross pieces."""
        found = self._hashes[: max(len(self._hashes) - n + 1, 0)]
        for k in range(1, n):
            found = mixed(found * np.uint64(3) + self._hashes[k : k + len(found)])
        return found

    def pairs_inside(self) -> np.ndarray:
        """Whether each word and the next stand in one piece."""
        return self._pieces[1:] == self._pieces[:-1]

    def phrase(self, first: int, n: int) -> tuple[bytes, ...]:
        spans = zip(self._starts[first : first + n].tolist(), self._ends[first : first + n].tolist(), strict=True)
        return tuple(self._data[start:end] for start, end in spans)


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The texts of (lang, text as bytes), A-Z in lower case, in blocks of one language.

    Only texts above the size of a block are divided, at the end of a piece."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data, at = (text or b"").lower().translate(_SIGNS), 0
            while at < len(data):
                end = data.find(b"\n", at + BLOCK)
                end = len(data) if end < 0 else end
                waiting.setdefault(lang, []).append(data[at:end])
                size += end - at
                at = end + 1
                if size >= BLOCK:
                    yield from ((name, Words(name, b"\n".join(texts))) for name, texts in waiting.items())
                    waiting, size = {}, 0
    yield from ((name, Words(name, b"\n".join(texts))) for name, texts in waiting.items())


class Bits:
    """A table of bits that tells which hashes may be among those it was made from."""

    def __init__(self, hashes: DataFrame):
        """``hashes``: a stored table with one column."""
        size = 32 * hashes.count()
        self._shift = 64 - min(max(size.bit_length(), LEAST_BITS), MOST_BITS)
        place = F.shiftrightunsigned(F.col(hashes.columns[0]), self._shift) + 1  # bits are numbered from 1
        parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # 2**MOST_BITS bits at most
        self._table = np.zeros(1 << (64 - self._shift - 3), np.uint8)
        for part, bits in parts:
            self._table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(self._shift)
        return (self._table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def automaton(phrases: Iterable[Counted]) -> tuple[bytes, bytes, bytes]:
    """The automaton of sorted phrases: depths, last words (one a line) and weights of its states.

    Each phrase adds the states that it doesn't share with the one before."""
    depths, words, weights = bytearray(), [], []
    path: tuple[bytes, ...] = ()
    for phrase, n in phrases:
        shared = 0
        while shared < min(len(path), len(phrase)) and path[shared] == phrase[shared]:
            shared += 1
        for depth in range(shared, len(phrase)):
            depths.append(depth + 1)
            words.append(phrase[depth])
            weights.append(0)
        weights[-1] += n
        path = phrase
    return bytes(depths), b"\n".join(words), np.array(weights, "<i8").tobytes()


def weighted_phrases(depths: bytes, words: bytes, weights: bytes) -> Iterator[Counted]:
    """The phrases of an automaton in order, those of weight 0 left out."""
    path: list[bytes] = []
    for depth, word, n in zip(depths, words.split(b"\n"), np.frombuffer(weights, "<i8").tolist(), strict=True):
        path[depth - 1 :] = [word]
        if n:
            yield tuple(path), n


def likely_runs(words: Words, bits: Sequence[Bits], longest: int) -> Iterator[np.ndarray]:
    """For runs of 1 to ``longest`` words: whether the run at each place may be frequent.

    ``bits``: the frequent runs of 1, 2, ... words, as far as they are known."""
    likely = np.ones(len(words.runs(1)), bool)
    for n in range(1, longest + 1):
        if n > 1:
            likely = likely[:-1] & likely[1:]
        if n == 2:
            likely &= words.pairs_inside()
        if n <= len(bits):
            likely[likely] = bits[n - 1].known(words.runs(n)[likely])
        yield likely


def _frequent(texts: DataFrame, chosen: Callable[[Words], np.ndarray], least: int) -> DataFrame:
    """Those of the ``chosen`` hashes that occur at least ``least`` times, with lang and n.

    For each language, the row without a hash tells how many were chosen in all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in blocks(batches):
            found, counts = np.unique(chosen(words), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(found) + 1), pa.string()), pa.concat_arrays([pa.array(found.view(np.int64)), pa.nulls(1, pa.int64())]),
                 pa.array([*counts.tolist(), int(counts.sum())], pa.int64())], names=["lang", "hash", "n"])

    counts = texts.mapInArrow(counted, "lang string, hash long, n long")
    return stored(counts.groupBy("lang", "hash").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("hash").isNull()), "frequent_hashes")


def phrase_counts(texts: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """lang, phrase, words and n of all phrases that occur ``least`` times, single words included;
    and lang and total, the number of all its words.

    ``texts``: lang (not null) and text as bytes."""
    known: list[Broadcast[Bits]] = []
    for n in range(1, min(longest, COUNTED_FIRST) + 1):
        def chosen(words: Words, n: int = n, known: tuple = tuple(known)) -> np.ndarray:
            *_, likely = likely_runs(words, [bits.value for bits in known], n)
            return words.runs(n)[likely]

        frequent = _frequent(texts, chosen, least)
        hashes = frequent.where("hash is not null").select("hash")
        known.append(texts.sparkSession.sparkContext.broadcast(Bits(hashes)))
        if n == 1:
            totals = frequent.where("hash is null").select("lang", F.col("n").alias("total"))
        if n == 2:
            ranges = hashes.count() // PAIRS + 1

    def automata_of(phrases: Iterable[list]) -> pa.RecordBatch:
        ranged: dict[tuple, list[Counted]] = {}
        for lang, part, phrase, n in phrases:
            ranged.setdefault((lang, part), []).append((phrase, n))
        return pa.RecordBatch.from_pylist(
            [dict(zip(SHARD.names, (*key, *automaton(sorted(found))), strict=True)) for key, found in ranged.items()], SHARD)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases: dict[int, list] = {}  # by hash: lang, range, words, count
        for lang, words in blocks(batches):
            two = words.runs(2)
            for n, likely in enumerate(likely_runs(words, [bits.value for bits in known], longest), start=1):
                places, runs = np.flatnonzero(likely), words.runs(n)
                found, first, times = np.unique(runs[places], return_index=True, return_counts=True)
                places = places[first]
                parts = (runs if n == 1 else two)[places] % np.uint64(ranges)
                for run, place, part, count in zip(*(a.tolist() for a in (found, places, parts, times)), strict=True):
                    if run in phrases:
                        phrases[run][3] += count
                    else:
                        phrases[run] = [lang, part, words.phrase(place, n), count]
            if len(phrases) >= PHRASES:
                yield automata_of(phrases.values())
                phrases = {}
        yield automata_of(phrases.values())

    def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sums = None, Counter()
        for batch in itertools.chain(batches, [None]):
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True) if batch else [(None, None, b"", b"", b"")]
            for lang, part, *states in rows:
                if (lang, part) != last:
                    kept = [(last[0], b" ".join(phrase).decode(), len(phrase), n) for phrase, n in sums.items() if n >= least]
                    if kept:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*kept, strict=True)], names=["lang", "phrase", "words", "n"])
                    last, sums = (lang, part), Counter()
                if batch:
                    for phrase, n in weighted_phrases(*states):
                        sums[phrase] += n

    automata = texts.mapInArrow(shards, "lang string, part long, depths binary, words binary, weights binary")
    counted = automata.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(
        united, "lang string, phrase string, words long, n long")
    return stored(counted, "phrase_counts"), totals


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words of each language that stand out most.

    ``docs`` has lang (null: und) and text (null: empty).  A phrase that occurs a
    times among n words, cut into parts that occur l and r times, scores
    1000 a n / (l r), rounded down; the cut with the lowest score counts, the
    first of equals.  Phrases below ``least`` are left out, and so are those that
    only ever occur within one longer phrase.  Of each language the ``best`` stay:
    by score, then a, both descending, then by phrase.

    Columns: lang, rank, phrase, a, l, r, n, score.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").cast("binary"))
    counts, totals = phrase_counts(texts, longest, least)
    part = lambda words, start, length: F.array_join(F.slice(words, start, length), " ")
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1")
    # What holds a phrase every time also holds it with one word more every time.
    longer = phrases.where("words > 2").select("lang", F.explode(F.array(
        part(words, F.lit(1), F.size(words) - 1), part(words, F.lit(2), F.size(words) - 1))).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("within is null or within < n").select("lang", "phrase", F.col("n").alias("a"))

    at = F.col("at")
    cuts = stored(kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("at")).select(
        "lang", "phrase", "a", "at", part(words, F.lit(1), at).alias("first"), part(words, at + 1, F.size(words) - at).alias("rest")), "cuts")
    weight = lambda name, number: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(number))
    score = F.expr("cast(1000 * cast(a as decimal(16,0)) * cast(n as decimal(16,0)) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    scored = (cuts.join(weight("first", "l"), ["lang", "first"]).join(weight("rest", "r"), ["lang", "rest"])
              .join(totals.withColumnRenamed("total", "n"), "lang").withColumn("score", score))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "at", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
