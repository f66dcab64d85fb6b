"""Clusters of spellings that are similar to one another.

Two match keys are linked when their fuzzy score is at least 80, and a cluster
is what links connect.  Comparing all pairs is avoided in two steps:

1. Keys that share a word and differ in length by a factor from 1.5 to 8 always
   score 85.5 or more.  All keys with the same word and length therefore hang on
   one of them as soon as the word also occurs in a key of such another length,
   and no pair within a frequent word is ever listed.
2. Only keys that are still apart are scored, and only if they can reach 80.
   Then the shorter one keeps so much of its text that the two share a pair of
   neighbouring letters, or one of the words that make up most of it.  Each key
   looks for others by its rarest letter pairs and words alone.

No link is lost: the bounds below follow from the score's definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.fuzzy import weighted_ratio_col
from retentio.operators.components import connected_components
from retentio.operators.matching import MATCH_THRESHOLD


def _described(keys: DataFrame) -> DataFrame:
    words = F.array_sort(F.split("key", " "))
    return keys.select("key", F.length("key").alias("length"), words.alias("words"))


def word_links(keys: DataFrame) -> DataFrame:
    """Links that follow from a shared word and the two lengths, as a few links
    per word that connect the same keys."""
    held = _described(keys).select("length", "key", F.explode(F.array_distinct("words")).alias("word"))
    groups = held.groupBy("word", "length").agg(F.min("key").alias("first"))
    longer = groups.select("word", F.col("length").alias("more"), F.col("first").alias("other"))
    # At most one row per word and pair of lengths.
    far = groups.join(longer, "word").where("2 * more >= 3 * length and more <= 8 * length")
    ends = far.select("word", F.explode(F.array("length", "more")).alias("length")).distinct()
    within = held.join(groups.join(ends, ["word", "length"]), ["word", "length"]).select("key", F.col("first").alias("other"))
    return far.select(F.col("first").alias("key"), "other").unionByName(within)


def _letter_pairs(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(2)))


def _by_letters(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each key looks for and what it is found by: letter pairs.

    The score compares keys as they are, with sorted words, and with sorted
    distinct words.  If texts of n and at least n letters score 80, at most 0.6 n
    of the shorter one's n - 1 letter pairs are broken up, so that looking for all
    but the last 0.4 n - 2 of them is enough.  Single letters, and two letters
    with one between them, are the only texts without an unbroken pair."""
    ways = F.array(F.col("key"), F.array_join("words", " "), F.array_join(F.array_distinct("words"), " "))
    texts = _described(keys).select("key", "length", F.posexplode(ways).alias("way", "text")).withColumn("size", F.length("text"))
    pairs = texts.select("key", "length", "way", "size", F.explode(_letter_pairs(F.col("text"))).alias("part"))
    outer = F.when(F.col("size") == 3, F.array(F.concat(F.substring("text", 1, 1), F.substring("text", 3, 1)))).otherwise(F.array())
    parts = F.array_distinct(F.concat(_letter_pairs(F.col("text")), F.split("text", ""), outer))
    index = texts.select("key", "length", "way", "size", F.explode(parts).alias("part"))
    rare = Window.partitionBy("key", "way").orderBy("n", "part")
    kept = F.greatest(F.lit(1), F.ceil((F.col("size") * 2 - 5) / 5))
    looked_for = (
        pairs.join(index.groupBy("way", "part").agg(F.count(F.lit(1)).alias("n")), ["way", "part"])
        .withColumn("place", F.row_number().over(rare)).where(F.col("place") <= F.greatest(F.lit(1), F.col("size") - kept))
    )
    return looked_for.select("key", "length", "way", "size", "part").distinct(), index


def _by_words(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each key looks for and what it is found by: words.

    Shared words alone give a score of 80 only if the other words, with a space
    each, make up at most 3/11 of a key.  Its rarest words that are longer than
    that together hold a shared one."""
    words = _described(keys).withColumn("words", F.array_distinct("words"))
    # Way 3, next to the three ways of comparing letters; sizes don't matter here.
    index = words.select("key", "length", F.lit(3).alias("way"), F.lit(0).alias("size"), F.explode("words").alias("part"),
                         F.length(F.array_join("words", " ")).alias("total"))
    before = Window.partitionBy("key").orderBy("n", "part").rowsBetween(Window.unboundedPreceding, -1)
    looked_for = (
        index.join(index.groupBy("part").agg(F.count(F.lit(1)).alias("n")), "part")
        .withColumn("passed", F.coalesce(F.sum(F.length("part") + 1).over(before), F.lit(0))).where("11 * passed <= 3 * total")
    )
    return looked_for.select("key", "length", "way", "size", "part"), index.drop("total")


def candidate_pairs(keys: DataFrame) -> DataFrame:
    """Pairs of keys of different ``root`` (columns key, root) that may score 80 or more."""
    (letters, by_letter), (words, by_word) = _by_letters(keys), _by_words(keys)
    roots = keys.select("key", "root")
    seeking = letters.unionByName(words).join(roots, "key")
    found = by_letter.unionByName(by_word).join(roots, "key").select(
        "way", "part", F.col("key").alias("other"), F.col("root").alias("other_root"),
        F.col("length").alias("other_length"), F.col("size").alias("other_size"))
    near = "root <> other_root and size <= other_size and length <= 8 * other_length and other_length <= 8 * length"
    return seeking.join(found, ["way", "part"]).where(near).select(
        F.least("key", "other").alias("key"), F.greatest("key", "other").alias("other"),
        F.when(F.col("key") < F.col("other"), F.col("root")).otherwise(F.col("other_root")).alias("root"),
        F.when(F.col("key") < F.col("other"), F.col("other_root")).otherwise(F.col("root")).alias("other_root")).distinct()


def variant_clusters(keys: DataFrame, folder: str, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """``keys`` (key, distinct and not empty, and any other columns) with
    ``cluster_key``, the smallest key of its cluster, and ``cluster_size``.

    ``threshold`` is 80 or more, but at most 85.5, up to which a shared word is
    enough.  Steps are written under ``folder``, which must be new."""
    if not 80 <= threshold <= 85.5:
        raise ValueError("the threshold must lie from 80 to 85.5")
    by_word = connected_components(word_links(keys), f"{folder}/by_word").withColumnRenamed("node", "key")
    rooted = keys.select("key").join(by_word, "key", "left").select("key", F.coalesce("root", "key").alias("root"))
    rooted.write.parquet(f"{folder}/rooted")
    rooted = keys.sparkSession.read.parquet(f"{folder}/rooted")
    linked = candidate_pairs(rooted).where(weighted_ratio_col("key", "other") >= threshold).select("root", "other_root")
    merged = connected_components(linked, f"{folder}/merged").select(F.col("node").alias("root"), F.col("root").alias("top"))
    clusters = rooted.join(merged, "root", "left").select("key", F.coalesce("top", "root").alias("cluster_key"))
    sizes = clusters.groupBy("cluster_key").agg(F.count(F.lit(1)).alias("cluster_size"))
    return keys.join(clusters.join(sizes, "cluster_key"), "key")
