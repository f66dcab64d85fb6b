"""Licence notices in documents.

Two scans complement each other.  Phrases are found where their words stand in
a row.  Notices that were reworded, reordered or cut are found by an exact
set-similarity join of text blocks with notice templates: a block matches if it
contains at least a given share of a template's distinct words.  Notices are
often wrapped, so a block is a line with the words that follow it, as many as the
longest template has.

The join orders the templates' words by how many documents hold them, rarest
first.  A block that matches must hold one of a template's first few words
(prefix filter) and enough template words in all (length filter), and from a
shared word on, both must have enough words left (positional filter).  Only
what remains is compared in full.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which works are put under a licence, and the label of each.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "you may not use this file except in compliance with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "licensed under the GNU General Public License, version 3": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution License": "cc-by",
}
CONTAINMENT = 0.9
#: Everything but digits, letters and characters beyond ASCII separates words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WITHIN = BETWEEN.replace("[", "[^", 1)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN), "")


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words, and ``places``: an array of (word, label), the number of
    the word, from 0, at which each phrase begins.  Null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    # Most texts hold no phrase: their words are only counted.
    some = "(?i)" + "|".join(BETWEEN.join(phrase.split()) for phrase in phrases)
    words = F.col("words")

    def places(phrase: str, label: str) -> Column:
        first, *rest = phrase.split()

        def here(word: Column, at: Column) -> Column:
            found = word == first
            for k, other in enumerate(rest, 1):
                found &= F.coalesce(F.get(words, at + k) == other, F.lit(False))
            return F.when(found, F.struct(at.cast("long").alias("word"), F.lit(label).alias("label")))

        return F.filter(F.transform(words, here), lambda place: place.isNotNull())

    counted = docs.select("doc_id", F.size(_words(text)).cast("long").alias("n_words"),
                          F.when(text.rlike(some), _words(_lower(text))).alias("words"))
    found = F.concat(*(places(phrase, label) for phrase, label in phrases.items()))
    return counted.select("doc_id", "n_words", F.coalesce(F.when(words.isNotNull(), found), F.array().cast(
        "array<struct<word:bigint,label:string>>")).alias("places"))


def _blocks(text: Column, more: int) -> Column:
    """Every line with up to ``more`` words that follow it."""
    return F.regexp_extract_all(text, F.lit(rf"(?md)^(?=([^\n]*+(?:{BETWEEN}+{WITHIN}+){{0,{more}}}))"), F.lit(1))


def contained_notices(docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, block, label and containment of every notice that contains at
    least ``containment`` of a template's words.

    A notice may run over several lines; ``block`` is the number, from 0, of the
    first.  Runs of lines that hold a shorter run with enough words don't count.
    A wrapped notice that can spare its first line's words has a row for each."""
    spark = docs.sparkSession
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    between = {code: " " for code in range(128) if not chr(code).isalnum()}
    split = {text: text.translate(lower).translate(between).split() for text in templates}
    sets = {text: set(words) for text, words in split.items()}
    vocabulary = sorted(set().union(*sets.values()))
    text = F.coalesce("text", F.lit(""))
    known = F.array(*map(F.lit, vocabulary))
    # One row for each word of the templates, whatever the corpus holds.
    frequency = dict(docs.select(F.explode(F.array_intersect(known, F.split(_lower(text), BETWEEN))).alias("word"))
                     .groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
    prefixes = []
    for notice, label in templates.items():
        words = [word for word in order if word in sets[notice]]
        needed = math.ceil(containment * len(words) - 1e-9)
        prefixes += [(word, label, words, at, needed) for at, word in enumerate(words[: len(words) - needed + 1])]
    schema = "word string, label string, words array<string>, at int, needed int"
    # As many rows as the templates have words at most: a bounded broadcast.
    index = F.broadcast(spark.createDataFrame(prefixes, schema))
    least, first, longest = min(p[4] for p in prefixes), sorted({p[0] for p in prefixes}), max(map(len, split.values()))
    some = f"(?i)(?<!{WITHIN[:-1]})(?:{'|'.join(first)})(?!{WITHIN[:-1]})"
    blocks = docs.where(text.rlike(some)).select("doc_id", F.posexplode(_blocks(text, longest)).alias("block", "run"))
    blocks = blocks.where(F.col("run").rlike(some)).select(
        "doc_id", "block", _words(_lower(F.col("run"))).alias("run"), F.size(_words(F.substring_index("run", "\n", 1))).alias("line"))
    # Words far apart on a long line are no notice: lines are read in windows, which overlap by the longest template.
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.col("line") - 1, F.lit(0)), F.lit(longest))).alias("start")
    blocks = blocks.select("doc_id", "block", "run", "line", start).select(
        "doc_id", "block", F.slice("run", F.col("start") + 1, F.lit(2 * longest)).alias("run"), (F.col("line") - F.col("start")).alias("line"))
    ordered = F.array_intersect(F.array(*map(F.lit, order)), F.col("run"))
    blocks = blocks.withColumn("held", ordered).where(F.size("held") >= least)
    candidates = blocks.select("doc_id", "block", "run", "line", "held", F.posexplode("held").alias("place", "word")).join(index, "word")
    left = F.least(F.size("words") - F.col("at"), F.size("held") - F.col("place"))
    candidates = candidates.where(F.least("at", "place") + left >= F.col("needed"))
    shared = F.size(F.array_intersect("words", "held"))
    # The notice ends where enough of its words have appeared.  If the lines after
    # the first one hold enough of them up to there, it begins in one of those.
    run, line = F.col("run"), F.col("line")
    places = F.array_sort(F.filter(F.transform("words", lambda word: F.array_position(run, word)), lambda place: place > 0))
    end = F.get(places, F.col("needed") - 1).cast("int")
    later = F.slice(run, line + 1, F.greatest(end - line, F.lit(0)))
    begins = F.size(F.array_intersect("words", later)) < F.col("needed")
    return (candidates.where(shared >= F.col("needed")).where(begins)
            .groupBy("doc_id", "block", "label").agg(F.max(shared / F.size("words")).alias("containment")))


def licence_labels(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, places, and ``notices``, an array
    of (block, label, containment)."""
    notices = contained_notices(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("block", "label", "containment")).alias("notices"))
    return phrase_places(docs).join(notices, "doc_id", "left")
