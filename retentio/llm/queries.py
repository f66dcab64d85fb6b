"""The corpus jobs over a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import (bpe, collocations, exact_dedup, fingerprints, jaccard_join, licenses, line_dedup, mixing, packing, passages,
                          quality, toxicity)
from retentio.llm.tables import documents, labels, stored
from retentio.session import new_run_dir


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of the id's digits, is kept from every classifier."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many lines it had, how many another document keeps, and the digest of the rest."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    index = line_dedup.LineIndex(spark, new_run_dir(spark, "line_index"))
    index.add(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of toxicity of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = toxicity.fit(labels(spark, tables_dir).where(~held_out(F.col("doc_id"))), docs)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices per document."""
    found = licenses.licence_labels(documents(spark, tables_dir))
    at, named = F.col("places.word"), F.col("places.label")
    noticed = F.coalesce(F.col("notices.label"), F.array().cast("array<string>"))
    joined = lambda values: F.array_join(F.array_sort(F.array_distinct(values)), ",")
    best = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, noticed)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.token_pieces(documents(spark, tables_dir), bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stored(pieces, "token_pieces"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    # With both steps in one stage, each core would need the memory of two Python processes.
    found = bpe.decode(stored(bpe.encode(documents(spark, tables_dir), ranks), "token_ids"), ranks)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of its copies that stays."""
    checkpoint = new_run_dir(spark, "exact_dedup_state")
    exact_dedup.absorb(spark, f"{tables_dir.rstrip('/')}/documents.parquet", checkpoint)
    found = exact_dedup.decisions(documents(spark, tables_dir), exact_dedup.state(spark, checkpoint))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))


def fingerprint_likeness(versions: DataFrame) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how near they are to each other and to the next document.

    ``versions``: doc_id, next_id, text and edited, the text of the copy."""
    both = versions.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                           F.posexplode(F.array("text", "edited")).alias("version", "text"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    found = fingerprints.fingerprints(both, [*keys, "version"]).groupBy(*keys).agg(
        *(F.first(F.when(F.col("version") == k, F.col("fingerprint")), True).alias(name) for k, name in ((0, "own"), (1, "edited"))))
    found = stored(found, "fingerprints")
    following = found.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return found.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_text(F.col("own")).alias("fingerprint"), fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with at least 90 % of their three-word shingles in common, directly or through others."""
    return jaccard_join.near_duplicates(documents(spark, tables_dir), n=3, percent=90)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share passages of 50 words or more with others, and where."""
    return passages.repeated_passages(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of good quality of every document; those at 0.5 or above are kept."""
    docs = documents(spark, tables_dir)
    model = quality.fit(labels(spark, tables_dir).where(~held_out(F.col("doc_id"))), docs)
    return quality.score(docs.select("doc_id", "source", "lang", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).alias("kept"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources have set weights."""
    return mixing.mixed_documents(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return collocations.collocations(documents(spark, tables_dir))
