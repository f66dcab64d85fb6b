"""Corpus operators on small invented documents, against brute-force versions.

All texts here are made up for the tests, the insults in them included."""

import hashlib
import itertools
import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from retentio.llm import (bpe, exact_dedup, fingerprints, jaccard_join, licenses, line_dedup, packing, passages, quality, queries,
                          toxicity)
from retentio.llm.tables import discard, stored
from retentio.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _line string, region int"


def words(seed, n, size=5000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(size)}" for _ in range(n)]


def corpus():
    """Odd texts, copies, near copies, shared lines and passages."""
    base, shared = words(1, 300), " ".join(words(2, 70))
    texts = [None, "", " ", "\n\n", "one", "Two words", "Released under the MIT License.", "mit LICENSE mit license", "é" * 3000,
             "A line that several documents share\nfirst", "  a LINE that several documents share\t\nsecond",
             "a line that several documents share\nthird\na line that several documents share"]
    texts += [" ".join(base)] * 4
    for k in range(12):
        near = list(base)
        for at in random.Random(k).sample(range(300), k):
            near[at] = f"changed{k}"
        texts.append(" ".join(near))
    texts += [" ".join(words(100 + k, 90)) + " " + shared + "\n" + " ".join(words(200 + k, 40)) for k in range(5)]
    texts += [" ".join(words(300 + k, 200)) for k in range(10)] + [" ".join(words(9, 20_000))]
    return [(3 * k + 1, text, "en", f"src{k % 3}", len(text or ""), "other", k) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    path = tempfile.mkdtemp(prefix="corpus-") + "/documents.parquet"
    spark.createDataFrame(corpus(), SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def groups(texts, n, percent):
    """Component ids by comparing all pairs."""
    sets = {}
    for doc_id, text in texts.items():
        found = (text or "").lower().split()
        k = min(n, len(found))
        sets[doc_id] = {tuple(found[i : i + k]) for i in range(len(found) - k + 1)} if found else set()
    root = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return root


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, n, percent):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs, n, percent).collect()}
    assert got == groups(texts, n, percent)


@pytest.mark.parametrize("pivots", [2, jaccard_join.PIVOTS])
def test_texts_with_little_in_common_are_not_compared(spark, monkeypatch, pivots):
    # Every n-gram is in twelve texts, so each text meets many others that share a half with it at most.
    halves = [words(1000 + k, 60, 10**9) for k in range(24)]
    texts = {12 * a + b: halves[a] + halves[12 + b] for a in range(12) for b in range(12)}
    texts |= {200 + k: ["other", *texts[13 * k][1:]] for k in range(4)}
    texts = {k: " ".join(text) for k, text in texts.items()}
    compared, measured = [], jaccard_join._measured
    monkeypatch.setattr(jaccard_join, "PIVOTS", pivots)
    monkeypatch.setattr(jaccard_join, "_measured", lambda pairs, *rest: compared.append(pairs.count()) or measured(pairs, *rest))
    found = jaccard_join.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), 3, 90).collect()
    assert {row.doc_id: row.component_id for row in found} == groups(texts, 3, 90)
    assert sum(compared) <= 8  # four pairs, from either side


def test_least_distance_is_never_too_large(spark):
    pick, rows = random.Random(5), []
    for _ in range(200):
        one = [pick.getrandbits(64) for _ in range(pick.choice([1, 9, 100, 3000]))]
        two = one[pick.randrange(len(one)) :] + [pick.getrandbits(64) for _ in range(pick.randrange(len(one)))]
        sketches = [jaccard_join._sketch(np.array(x, np.uint64)).tolist() for x in (one, two)]
        rows.append((1 - len({*one} & {*two}) / len({*one} | {*two}), len(one), len(two), *sketches[0], *sketches[1]))
    names = ["distance", "size_1", "size_2", *(f"{c}_{k}" for k in (1, 2) for c in jaccard_join.SKETCH)]
    found = spark.createDataFrame(rows, names).select("distance", jaccard_join._least_distance().alias("least")).collect()
    assert all(row.least <= row.distance + 1e-12 for row in found)


def test_documents_without_an_id_stay(spark):
    text = " ".join(words(1, 100))
    rows = spark.createDataFrame([(1, text), (2, text), (None, " ".join(words(2, 100))), (None, None)], "doc_id long, text string")
    rest = corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in rest) == [(0, ""), (0, " ".join(words(2, 100))), (1, text)]


def test_exact_duplicates_keep_the_greatest_id(spark, docs):
    path = docs.inputFiles()[0].rsplit("/", 1)[0]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    # A digest that tells nothing but the length makes different texts collide.
    for digest in (exact_dedup.sha256_of, lambda text: F.length(text).cast("string")):
        checkpoint = new_run_dir(spark, "state")
        for _ in range(2):  # the second call finds nothing new
            exact_dedup.absorb(spark, path, checkpoint, digest)
        for row in exact_dedup.decisions(docs, exact_dedup.state(spark, checkpoint), digest).collect():
            same = [k for k, text in texts.items() if text == texts[row.doc_id]]
            assert (row.keep_id, row.group_size) == (max(same), len(same))


def without_shared_lines(texts, least_docs):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line_dedup.line_key(line.encode(), 20)].add(doc_id)
    stays = lambda k, key: key is None or len(holders[key]) < least_docs or max(holders[key]) == k
    return {k: "\n".join(x for x in (t or "").split("\n") if stays(k, line_dedup.line_key(x.encode(), 20))) for k, t in texts.items()}


def test_lines_come_back_when_documents_are_deleted(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    index = line_dedup.LineIndex(spark, new_run_dir(spark, "lines"), shards=3)
    index.add(docs)
    assert {r.doc_id: r.text for r in index.clean(docs).collect()} == without_shared_lines(texts, 3)
    last = max(k for k, t in texts.items() if "several documents" in (t or ""))
    index.delete(spark.createDataFrame([(last,)], "doc_id long"))
    rest = {k: t for k, t in texts.items() if k != last}
    assert {r.doc_id: r.text for r in index.clean(docs.where(F.col("doc_id") != last)).collect()} == without_shared_lines(rest, 3)


def test_filters_are_dealt_anew_as_repeated_lines_grow(spark):
    texts = {k: "\n".join(f"the shared line with number {n}" for n in range(k % 7, 40)) for k in range(12)}
    rows = lambda ids: spark.createDataFrame([(k, texts[k]) for k in ids], "doc_id long, text string")
    index = line_dedup.LineIndex(spark, new_run_dir(spark, "lines"), shards=1, shard_keys=5)
    for ids in (range(2), range(2, 5), range(5, 12)):  # no line is repeated at first
        index.add(rows(ids))
    assert {r.doc_id: r.text for r in index.clean(rows(range(12))).collect()} == without_shared_lines(texts, 3)
    index.delete(rows([11]))
    assert {r.doc_id: r.text for r in index.clean(rows(range(11))).collect()} == without_shared_lines({k: texts[k] for k in range(11)}, 3)


def test_shared_passages_stay_in_one_document(docs):
    found = {r.doc_id: r.passages for r in passages.repeated_passages(docs).collect()}
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    runs = defaultdict(set)
    for k, text in texts.items():
        for i in range(len(text) - 49):
            runs[tuple(text[i : i + 50])].add(k)
    assert set(found) == {k for holders in runs.values() if len(holders) > 1 for k in holders}
    cut = " ".join(" ".join((r.text or "").split()) for r in passages.without_repeats(docs).collect())
    assert cut.count(" ".join(words(2, 70))) == 1


def test_one_copy_stays_wherever_tasks_divide_a_group():
    context = lambda *last: b"".join(k.to_bytes(4, "little") for k in (*range(1, 24), *last))
    for ids in itertools.permutations([5, 50, 10, 70]):
        # The contexts differ in their last word, so the documents are not in the order of their ids.
        group = [(2, context(k), context(0), doc_id, 0) for k, doc_id in enumerate(ids)]
        rows = [(1, context(0), context(0), 1, 0), *group, (3, context(0), context(0), 2, 0)]
        for a, b in itertools.combinations(range(1, len(rows)), 2):
            tasks, found, edges = [rows[:a], rows[a:b], rows[b:]], [], []
            for task in tasks:
                neighbours = passages.Neighbours(50, 26)
                found += neighbours.matches(task)
                edges += neighbours.edges()
            found += passages.Neighbours(50, 26).matches(sorted(edges))
            assert {doc_id for doc_id, _, _, kept in found if not kept} == {10, 50, 70}


def test_byte_pairs_equal_the_public_library_and_decode(docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    odd = ["".join(pick.choice(" \n\tab'sé　.1 rt") for _ in range(pick.randrange(30))) for _ in range(2000)]
    encoded = bpe.replaying(bpe.MergeReplay(ranks))(odd)
    assert [len(x) // 4 for x in encoded] == [len(public.encode_ordinary(x)) for x in odd]
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).join(docs, "doc_id").collect():
        assert row.ids == public.encode_ordinary(row.text or "") and bytes(row.decoded) == (row.text or "").encode()


def test_forgotten_words_are_encoded_again(monkeypatch):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = [" ".join(words(7 * k % 40, 9)) for k in range(200)]
    want = bpe.replaying(bpe.MergeReplay(ranks))(texts)
    monkeypatch.setattr(bpe, "MEMORY", 60)
    forgetful = bpe.replaying(bpe.MergeReplay(ranks))
    assert [forgetful([text])[0] for text in texts] == want


def test_documents_without_text_decode_to_nothing(spark):
    ranks = {bytes([code]): code for code in range(256)}
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {(r.doc_id, bytes(r.decoded)) for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()} == {(1, b""), (2, b"")}


def test_sequences_are_filled_without_gaps(docs):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rows = packing.packed_documents(docs, ranks).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids[row.doc_id]) // 4 and len(row.ids) == 4 * row.length
        ids[row.doc_id] += bytes(row.ids)
        sequences[row.sequence_id].append((row.offset, row.length))
    for row in docs.collect():
        want = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert ids[row.doc_id] == b"".join(i.to_bytes(4, "little") for i in want)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.LENGTH
    # No packing needs fewer sequences than the tokens fill, or than there are pieces longer than half a sequence.
    least = max(-(-sum(r.length for r in rows) // packing.LENGTH), sum(r.length > packing.LENGTH // 2 for r in rows))
    assert least <= len(sequences) <= least + 1


def test_fingerprints_ignore_order_and_follow_edits(spark):
    a, b, c = ("\n".join(" ".join(words(10 * k + i, 30)) for i in range(6)) for k in range(3))
    turned = "\n".join(reversed(a.split("\n")))
    less, line = a.rsplit("\n", 1)
    rows = spark.createDataFrame(list(enumerate([a, turned, less, line, less + "\n" + b.split("\n")[0], c, None, ""])), "doc_id long, text string")
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(rows, ["doc_id"]).collect()}
    assert prints[0] == prints[1] and prints[6] == prints[7]
    lit = lambda k: F.array(*map(F.lit, prints[k]))
    got = spark.range(1).select(
        fingerprints.added(lit(2), lit(3)).alias("sum"), fingerprints.removed(lit(0), lit(3)).alias("rest"),
        fingerprints.likeness(lit(0), lit(4)).alias("near"), fingerprints.likeness(lit(0), lit(5)).alias("far")).first()
    assert got["sum"] == prints[0] and got.rest == prints[2] and got.near > 0.6 and got.far < 0.4


def test_likeness_is_about_the_share_of_common_phrases(spark):
    signs = lambda seed, n: " ".join("".join(random.Random(f"{seed} {k}").choices("$%&#", k=6)) for k in range(n))
    pairs = []
    for k, text in enumerate([" ".join(words(1, 400)), signs(1, 300), "x".join(words(2, 200)), "\n".join(words(3, 300)), " ".join(words(4, 40))]):
        for kept in (0, len(text) // 2, len(text) * 3 // 4, len(text)):
            pairs.append((text, text[:kept] + " ".join(words(50 + k, 3000))[: len(text) - kept]))

    def phrases(text):
        return Counter(pair for line in text.split("\n") for parts in [re.findall(r"\S{1,12}", line)] for pair in zip(parts, [*parts[1:], None]))

    rows = spark.createDataFrame([(k, side, text) for k, pair in enumerate(pairs) for side, text in enumerate(pair)], "doc_id int, side int, text string")
    prints = fingerprints.fingerprints(rows, ["doc_id", "side"])
    one, two = (prints.where(f"side = {side}").select("doc_id", F.col("fingerprint").alias(f"f{side}")) for side in (0, 1))
    for row in one.join(two, "doc_id").select("doc_id", fingerprints.likeness(F.col("f0"), F.col("f1")).alias("near")).collect():
        a, b = map(phrases, pairs[row.doc_id])
        squares = lambda counts: sum(n * n for n in counts.values())
        a_less_b = {phrase: a[phrase] - b[phrase] for phrase in a | b}
        assert abs(row.near - max(0, 1 - squares(a_less_b) / (squares(a) + squares(b)))) < 0.25


def test_licence_phrases_and_reordered_notices(spark, docs):
    rows = {r.doc_id: r for r in licenses.licence_labels(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    at = next(k for k, t in texts.items() if t == "mit LICENSE mit license")
    assert sorted((p.word, p.label) for p in rows[at].places) == [(0, "mit"), (2, "mit")] and len(rows) == len(texts)
    text = "x\nRedistribution in source and binary forms, and use with or without modification, are permitted\ny"
    found = licenses.contained_notices(spark.createDataFrame([(1, text), (2, "use in source"), (3, None)], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.block, r.label, r.containment) for r in found] == [(1, 1, "bsd", 1.0)]


def test_wrapped_notices_are_found_where_they_begin(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated files"
    narrow = "\n".join("Permission is hereby granted, free of charge, to any person obtaining a copy of this software".split())
    texts = [f"x\n\n# {bsd}\ny", f"/*\n * {mit}", narrow, f"{bsd}\n{bsd}", bsd.replace("\n", " much else" * 30 + "\n" + "much else " * 30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for row in licenses.contained_notices(rows).collect():
        found[row.doc_id, row.label].append(row.block)
    assert {key: min(blocks) for key, blocks in found.items()} == {(0, "bsd"): 2, (1, "mit"): 1, (2, "mit"): 0, (3, "bsd"): 0}
    assert found[0, "bsd"] == [2] and 2 in found[3, "bsd"]


def test_notices_on_long_lines_stand_together(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    scattered = (" " + " ".join(words(1, 200)) + " ").join(reversed(notice.split()))
    long = [" ".join([*words(k, k), notice, *words(k + 1, 300)]) for k in range(0, 130, 7)]
    rows = spark.createDataFrame(list(enumerate([scattered, *long])), "doc_id long, text string")
    found = licenses.contained_notices(rows).collect()
    assert sorted((r.doc_id, r.block, r.label) for r in found) == [(k, 0, "apache") for k in range(1, len(long) + 1)]


def test_toxic_words_are_learned_from_labels(spark):
    insults = ["blorgface", "snarkwit", "grumblehead"]
    made = []
    for k in range(600):
        text = words(k, 60)
        if k % 3 == 0:
            text[10:13] = random.Random(k).sample(insults, 3)
        made.append((k, " ".join(text), int(k % 3 == 0)))
    rows = spark.createDataFrame([*made, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.where("doc_id < 400").select("doc_id", "toxic"), rows.drop("toxic"))
    got = toxicity.score(rows, model).where("doc_id >= 400").collect()
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in got if r.toxic is not None]
    assert sum(right) / len(right) > 0.95 and all(r.score < 0.5 for r in got if r.toxic is None)


def test_quality_is_learned_from_both_views(spark):
    made = [(k, " ".join(words(k, 80)) if k % 2 else "Buy!!! " * 60, "en", f"src{k % 2}", k % 2) for k in range(300)]
    rows = spark.createDataFrame([*made, (999, None, None, None, None)], "doc_id long, text string, lang string, source string, quality int")
    model = quality.fit(rows.where("doc_id < 200").select("doc_id", "quality"), rows.drop("quality"))
    got = quality.score(rows, model).where("doc_id between 200 and 300").collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in got)


def test_empty_tables_give_empty_results(spark, empty):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    index = line_dedup.LineIndex(spark, new_run_dir(spark, "lines"))
    index.add(empty)
    labels = empty.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    results = [
        index.clean(empty), jaccard_join.near_duplicates(empty), passages.without_repeats(empty), packing.packed_documents(empty, ranks),
        bpe.encode(empty, ranks), licenses.licence_labels(empty), fingerprints.fingerprints(empty, ["doc_id"]),
        toxicity.score(empty, toxicity.fit(labels, empty)), quality.score(empty, quality.fit(labels, empty))]
    assert [df.count() for df in results] == [0] * len(results)


def test_word_digests_are_stable():
    assert hashlib.sha256(jaccard_join.shingles("A b  c\td", 3).tobytes()).digest() == hashlib.sha256(jaccard_join.shingles("a B c d", 3).tobytes()).digest()


def test_discarded_tables_leave_no_files(spark):
    table, other = stored(spark.range(5), "numbers"), stored(spark.range(3), "numbers")
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
    discard(table)
    assert not os.path.exists(folder) and other.count() == 3
    with pytest.raises(KeyError):
        discard(spark.range(1))


def test_shared_regions_are_found_in_one_shuffle(spark, capsys):
    regions = spark.createDataFrame([(1, 7, 5, 0), (1, 7, 5, 0), (1, 8, 6, 1), (2, 7, 5, 1), (2, 7, 5, 1), (3, 8, 6, 0)],
                                    "region long, node long, size int, at int")
    shared = jaccard_join._shared(regions)
    assert sorted(map(tuple, shared.collect())) == [(1, 7, 5, 0, 3), (1, 8, 6, 1, 3)]
    capsys.readouterr()
    jaccard_join._shared(regions).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_texts_not_compared_are_dropped_before_the_shuffle(spark, capsys):
    docs = stored(spark.createDataFrame([(k, f"text {k}") for k in range(50)], "doc_id long, text string"), "texts")
    wanted = stored(spark.createDataFrame([(3, 1), (9, 1)], "doc_id long, size int"), "wanted")
    settings = {**jaccard_join.FEW_OF_MANY, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = jaccard_join._texts_of(wanted, docs)
        capsys.readouterr()
        found.explain()
        assert "might_contain" in capsys.readouterr().out
        assert sorted(row.text for row in found.collect()) == ["text 3", "text 9"]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_settings_of_a_write_end_with_it(spark):
    name = "spark.sql.join.preferSortMergeJoin"
    before = spark.conf.get(name)
    assert stored(spark.range(3), "numbers", {name: "false"}).count() == 3
    assert spark.conf.get(name) == before


def test_encoding_and_decoding_take_turns(spark, docs, capsys):
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = queries.bpe_round_trip(spark, folder)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_a_process_remembers_the_scores_of_one_model():
    for content in (b"first", b"second"):
        toxicity._gain(content * 20, b"other" * 20)
    assert toxicity._gain.cache_info().currsize == 1
    toxicity._gain.cache_clear()
