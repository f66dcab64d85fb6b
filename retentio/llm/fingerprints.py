"""Fingerprints of documents that can be added and subtracted.

A fingerprint is a vector of sums modulo 2**60.  Every paragraph (line) adds
hashes of its whole text to the first four numbers; they tell whether two
documents hold the same paragraphs, in any order.  It also adds, for each of
its phrases, pseudo-random bits to the counters of the other numbers; how far
these counters lie apart estimates how much of two documents differs.

As everything is a sum, the fingerprint of a document with a paragraph more or
less follows from the old one and the paragraph's own, without the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODULUS = (1 << 60) - 1
#: Two counters of 30 bits lie in each number; a phrase's hash feeds them from bits k and k + 30.
#: They hold the phrases of a text of up to two thousand million words.
SHIFTS = (0, 30)
COUNTERS = sum(1 << shift for shift in SHIFTS)
COUNTER = (1 << 30) - 1
EXACT = 4
SEEDS = (11, 12)
#: A phrase is two successive words; of longer words, two successive parts.
WORD = r"\S{1,12}"


def fingerprints(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (array of long) of every row's whole text.

    ``keys`` must tell the rows apart.  A null text counts as an empty one.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("_line"))
    words = lines.select(*keys, "_line", F.regexp_extract_all("_line", F.lit(WORD), F.lit(0)).alias("_words"))
    pairs = F.transform("_words", lambda word, at: F.xxhash64(word, F.get("_words", at + 1)))
    phrases = words.select(*keys, "_line", F.posexplode_outer(pairs).alias("_at", "_phrase"))
    hashed = phrases.select(
        *keys,
        *(F.when(F.coalesce("_at", F.lit(0)) == 0, F.xxhash64("_line", F.lit(k))).otherwise(0).alias(f"_line{k}") for k in (1, 2)),
        *(F.xxhash64(F.coalesce("_phrase", F.lit(0)), F.lit(seed)).alias(f"_phrase{seed}") for seed in SEEDS))
    low = F.lit((1 << 32) - 1)
    sums = [F.sum(part) for k in (1, 2) for part in (F.col(f"_line{k}").bitwiseAND(low), F.shiftrightunsigned(f"_line{k}", 32))]
    sums.append(F.count(F.lit(1)))
    sums += [F.sum(F.shiftrightunsigned(f"_phrase{seed}", k).bitwiseAND(F.lit(COUNTERS))) for seed in SEEDS for k in range(20)]
    names = [f"_sum{i}" for i in range(len(sums))]
    totals = hashed.groupBy(*keys).agg(*(s.alias(n) for s, n in zip(sums, names, strict=True)))
    return totals.select(*keys, F.array(*(F.col(n).bitwiseAND(F.lit(MODULUS)) for n in names)).alias("fingerprint"))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS)))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS)))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 15, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """About the share of phrases that two fingerprints have in common: 1 for
    the same paragraphs, near 0 for unrelated ones."""
    n_a, n_b = F.get(a, F.lit(EXACT)), F.get(b, F.lit(EXACT))
    first = EXACT + 2

    def spread(x: Column, n: Column) -> Column:
        """Sum of squares of the counters' distances from what is expected of n phrases."""
        parts = (F.shiftright(x, k).bitwiseAND(F.lit(COUNTER)) * 2 - n for k in SHIFTS)
        return sum((p * p for p in parts), F.lit(0)).cast("double")

    def apart(x: Column, y: Column) -> Column:
        parts = ((F.shiftright(x, k).bitwiseAND(F.lit(COUNTER)) - F.shiftright(y, k).bitwiseAND(F.lit(COUNTER))) * 2 - (n_a - n_b)
                 for k in SHIFTS)
        return sum((p * p for p in parts), F.lit(0)).cast("double")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    sketch_a, sketch_b = (F.slice(x, first, 20 * len(SEEDS)) for x in (a, b))
    both = total(F.transform(sketch_a, lambda x: spread(x, n_a))) + total(F.transform(sketch_b, lambda x: spread(x, n_b)))
    differing = total(F.zip_with(sketch_a, sketch_b, apart))
    near = F.when(both > 0, 1 - differing / both).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)))
