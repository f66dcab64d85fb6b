"""The whole way from documents to sequences, on a small invented corpus.

All texts are made up for the tests."""

import os
import random
import tempfile

import pytest
import tiktoken

import corpus_pipeline
from retentio.llm import bpe, quality

#: Columns that are none of the library's business, named like columns it makes itself.
EXTRA = ["gone", "drop", "Toxic", "row", "score", "_label", "keys", "place"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} int" for name in EXTRA)


def text(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    """Ordinary texts, two near copies, a passage and a line that several hold, and missing values."""
    line, passage = "A line that several of the documents share", text(999, 80)
    texts = [text(k, 120) for k in range(30)]
    texts += [text(100, 300), text(100, 300) + " more", *(f"{text(200 + k, 100)} {passage}\n{line}" for k in range(4)), "", None]
    rows = [(k, t, "en", "s", len(t or ""), *range(len(EXTRA))) for k, t in enumerate(texts)] + [(None, "no id", *[None] * (3 + len(EXTRA)))]
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    # Most labelled documents are called toxic, though no word tells them from the others.
    labels = [(k, k % 2, int(k % 3 > 0)) for k in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_documents_survive_and_copies_do_not(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id, r.piece)):
        ids = [int.from_bytes(row.ids[k : k + 4], "little") for k in range(0, len(row.ids), 4)]
        found[row.doc_id] = found.get(row.doc_id, []) + ids
    texts = {doc_id: public.decode(ids[:-1]) for doc_id, ids in found.items()}
    assert set(texts) == {None, *range(38)} - {31}
    assert all(texts[k] == text(k, 120) for k in range(30))
    joined = "\n".join(texts.values())
    assert joined.count(text(999, 80)) == 1 and joined.count("A line that several") == 1


def test_quality_ignores_other_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = quality.fit(spark.read.parquet(f"{tables}/labels.parquet"), docs)
    assert all(0 <= row.score <= 1 for row in quality.score(docs, model).collect())
