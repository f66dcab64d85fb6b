"""Mixes of small invented sources."""

import random
from collections import defaultdict

import pytest

from retentio.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string, row int"


def fair_targets(sizes, weights, most):
    """Shares by weight; what exceeds a source's limit goes to the others until nothing does."""
    total, targets, stopped = sum(sizes.values()), {}, set()
    while True:
        left = total - sum(most * sizes[s] for s in stopped)
        free = sum(w for s, w in weights.items() if s not in stopped)
        targets = {s: most * sizes[s] if s in stopped else left * w / free for s, w in weights.items()}
        over = {s for s in weights if s not in stopped and targets[s] > most * sizes[s]}
        if not over:
            return targets
        stopped |= over


def documents():
    pick = random.Random(5)
    names = ["a"] * 400 + ["B"] * 120 + ["c", "é", "only blanks"] + [None] * 60 + ["d"] * 30
    texts = [" ".join(["word"] * pick.randrange(1, 60)) for _ in names]
    texts[522] = " \t\n"
    rows = [(k, text, name, "other", k) for k, (text, name) in enumerate(zip(texts, names, strict=True))]
    rows += [(700, None, "d", "other", 0), (701, "", "d", "other", 0), (None, "no id", "d", "other", 0), (5, "an id twice", "a", "other", 0)]
    return rows


def test_sources_come_near_their_targets_and_no_document_too_often(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = mixing.mixed_documents(docs).collect()
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((r[0] or -1, len((r[1] or "").split())) for r in rows)
    sizes, taken, largest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    expected = fair_targets(sizes, dict(zip(names, [5, 2, 1] * 3, strict=False)), 3)
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= largest[source]
    again = mixing.mixed_documents(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'s' as source", "10L as size", "if(id % 2 = 0, 3.0D, 1.0D) as preference")
    sources = spark.createDataFrame([("s", 40_000, 20_000.0)], "source string, source_size long, target double")
    copies = defaultdict(int)
    for r in mixing.mix(docs, sources).collect():
        copies[r.doc_id % 2] += r.copies
    assert copies[0] + copies[1] == 2000
    assert 1400 < copies[0] < 1600


def test_empty_table_has_an_empty_mix(spark):
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).collect() == []
