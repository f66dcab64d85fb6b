"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on;
the last one returns the sequences.  ``run`` writes every stage's result to the
shared work folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import bpe, jaccard_join, line_dedup, packing, passages, queries, toxicity
from retentio.llm.tables import documents, labels, new_name, stored
from retentio.session import new_run_dir


def _with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the length of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that are more likely toxic than not.

    All stay if the labelled documents don't tell what toxic text looks like."""
    model = toxicity.fit(labels(spark, tables_dir), docs)
    if not model.toxic:
        return docs
    score = new_name(docs, "toxic")
    return toxicity.score(docs, model, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines in three documents or more stay in one of them."""
    index = line_dedup.LineIndex(spark, new_run_dir(spark, "line_index"))
    index.add(docs)
    return _with_text(index.clean(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document stays of each group with 80 % of their five-word shingles in common.

    Documents without an id belong to no group and stay."""
    groups = jaccard_join.near_duplicates(docs, n=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more stay in one document."""
    return _with_text(passages.without_repeats(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents as token ids, each piece with its place in a training sequence."""
    return packing.packed_documents(docs, bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
