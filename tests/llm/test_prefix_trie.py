"""The trie of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from spokes.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for node in filter(None, members):
        children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:d]] += not children[node]
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    parent = lambda node: min(members[node[:-1]]) if node else None
    return {
        (min(m), len(n)): (parent(n), len(m), children[n], leaves[n], saved[n], digest(n)) for n, m in members.items()
    }


@pytest.mark.parametrize("bits", [10, 1])
def test_trie_equals_brute_force(spark, bits, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", bits)
    monkeypatch.setattr(prefix_trie, "ID_BITS", bits)
    rng = random.Random(bits)
    said = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "caf\xe9", ""]))
    conversations = {c: [said() for _ in range(rng.choice([1, 2, 3, 9]))] for c in range(-3, 60)}
    conversations |= {100: [("user", "yes")] * 70, 101: [("user", "yes")] * 67 + [("user", "no")] * 40, 102: []}
    rows = [(c, None if i == 0 else i - 2, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "yes", "x")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got} == brute_force(conversations)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
