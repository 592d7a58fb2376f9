"""The conversation trie against a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from basketflow.llm import prefix_trie
from basketflow.llm.prefix_trie import PrefixTrie, trie_report, two_fattest


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of the report from conversations as lists of (role, text)."""
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    rows = set()
    for node, own in members.items():
        under = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in under) for n in under)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                  sum(len(n) == len(node) + 1 for n in under), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("trie_turns", [1_000_000, 20])
def test_report(spark, monkeypatch, trie_turns):
    """Made-up turns; a low ``TRIE_TURNS`` spreads a task's conversations over several tries."""
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", trie_turns)
    random.seed(6)
    texts = ["one", "two words", "", "a\tb\nc", "é\x1c"]
    conversations = {c: [(random.choice("ua"), random.choice(texts[:2 + c % 4])) for _ in range(random.choice([0, 1, 3, 6, 9]))]
                     for c in random.sample(range(-5, 1000), 80)}
    for c in range(2000, 2030):  # copies, and one long conversation with all its beginnings
        conversations[c] = [("u", "hot")] * (c - 1999 if c % 2 else 3)
    rows = [(c, i or None, role, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "u", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in trie_report(table.repartition(5), names).collect()]
    want = brute_force(conversations)
    assert len(got) == len(want) and set(got) == want


def test_nothing_and_turnless(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie_report(none).count() == 0
    row = trie_report(none, spark.createDataFrame([(7,), (5,)], "conv_id long")).first()
    assert tuple(row)[:7] == (5, 0, None, 2, 0, 1, 0) and row.ends_sha256 == hashlib.sha256(b"5,7").hexdigest()


def test_exit_edges():
    assert [two_fattest(*x) for x in ((0, 7), (4, 7), (5, 7), (6, 7), (7, 8), (3, 12))] == [4, 6, 6, 7, 8, 8]
    random.seed(7)
    trie, seen = PrefixTrie(0), {(): 0}
    for member in range(3000):
        path = tuple(random.choice("ab") for _ in range(random.randrange(1, 14)))
        keys = [path[:d] for d in range(len(path) + 1)]
        keys[0] = prefix_trie.ROOT
        assert trie.exit(keys)[1] == max(d for d in range(len(path) + 1) if path[:d] in seen)
        trie.insert(keys, [0] * len(keys), member, [])
        seen.update((path[:d], member) for d in range(len(path) + 1) if path[:d] not in seen)
    assert {(n[0] if n[2] else (), n[4]) for n in trie.expanded()} == set(seen.items())
