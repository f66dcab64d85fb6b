"""Tries of invented chats, against one that is built in plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from retentio.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def by_hand(turns, others=()):
    chats = defaultdict(list, {c: [] for c in others})
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    paths = {c: tuple(t[2:] for t in sorted(found)) for c, found in chats.items()}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    ends = {n: ",".join(map(str, sorted(c for c in ids if paths[c] == n))) for n, ids in members.items()}
    return sorted((min(ids), len(n), min(members[n[:-1]]) if n else -1, len(ids), children[n], leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, ids in members.items())


def chats():
    """Invented chats: templates that others continue, copies, gaps in the numbers and missing values."""
    pick, rows = random.Random(1), []
    for c in range(120):
        path = [("user", f"template {c % 3}")] * pick.randrange(7) + [("assistant", f"{pick.randrange(2)}" * 5)] * pick.randrange(4)
        rows += [(c, 3 * k if k or c % 2 else None, role, text, "other", k) for k, (role, text) in enumerate(path)]
    long = [(500, k, None, f"{k % 3}" if k % 5 else None, "other", 0) for k in range(700)]
    return rows + long + [(501, *row[1:]) for row in long[:650]] + [(None, 1, "user", "no conversation", "other", 0)]


def plain(rows):
    return sorted(tuple(-1 if v is None else v for v in row) for row in rows)


@pytest.mark.parametrize("block", [1, 4])
def test_same_as_a_trie_built_by_hand(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "IDS", 7)
    rows = chats()
    others = spark.createDataFrame([(7,), (900,), (901,), (None,)], "conv_id long")
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6), others, block).collect()
    assert plain(found) == by_hand(rows, (7, 900, 901))


def test_conversations_without_turns_and_none_at_all(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(none).collect() == []
    assert plain(conversation_trie.prefix_trie(none, spark.range(3).toDF("conv_id")).collect()) == by_hand([], range(3))
