"""Phrases of invented texts, against a count of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from retentio.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def by_counting(rows, longest, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= often[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, cut = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


def documents():
    pick = random.Random(3)
    common = ["The", "the", "of", "Été", "x y", "\x01"]
    rows = []
    for k in range(300):
        text = [pick.choice(common + [f"w{pick.randrange(400)}"]) for _ in range(80)]
        text[10:10] = ["as", "well", "as", "can", "be"] if k % 2 else ["new\tyork"]
        text[40] += pick.choice(".,;:!?\n\x0b\x0c\r")
        rows.append((k, pick.choice([" ", "  "]).join(text), pick.choice(["en", "en", "de", None, "und"]), "other", k))
    return rows + [(1000, None, "en", "", 0), (1001, "", None, "", 0), (1002, " ., ", "fr", "", 0), (1003, "go " * 5000, "en", "", 0)]


@pytest.mark.parametrize("block", [500, 2_000_000])
def test_same_as_counting_every_phrase(spark, monkeypatch, block):
    monkeypatch.setattr(collocations, "BLOCK", block)
    rows = documents()
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=20, best=30).collect()
    assert len(found) > 60
    assert sorted(map(tuple, found)) == by_counting(rows, 5, 20, 30)


def test_automata_hold_sorted_phrases():
    phrases = [((b"a",), 3), ((b"a", b"b", b"c"), 2), ((b"a", b"bb"), 1), ((b"b", b"b"), 5)]
    states = collocations.automaton(phrases)
    assert len(states[0]) == 6  # a, a b, a b c, a bb, b, b b
    assert list(collocations.weighted_phrases(*states)) == phrases


def test_no_text_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
