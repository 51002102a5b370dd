"""The tree of shared beginnings against a plain version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from roadprep.llm import prefix_trie
from roadprep.llm.prefix_trie import ROOT, PathTrie, fattest, prefix_tree


def expected(conversations):
    members, children = defaultdict(set), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = own + sum(saved[child] for child in children[node])
    ends = {node: ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node)) for node, ids in members.items()}
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, ids in members.items())


@pytest.mark.parametrize("batch_turns", [1 << 18, 40])
def test_tree_equals_a_plain_version(spark, monkeypatch, batch_turns):
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch_turns)
    draw, rows, conversations = random.Random(3), [], {}
    # Made-up chat turns for the test: few different ones, so that conversations branch at every depth.
    for conv_id in range(-5, 150):
        turns = [(draw.choice([None, "user", "tool"]), draw.choice(["", None, "hé", "yes please"]))
                 for _ in range(draw.choice([1, 1, 2, 3, 5, 9, 30]))]
        if conv_id % 3 == 0:
            turns = [("user", "hello")] * 6 + turns[:2]
        rows += [(conv_id, None if turn == 0 else turn, *turns[turn], "x") for turn in range(len(turns))]
        conversations[conv_id] = [(role or "", text or "") for role, text in turns]
    rows.append((None, 1, "user", "no conversation", "x"))
    conversations |= {1000: [], 1001: []}
    schema = "conv_id long, turn int, role string, text string, depth string"
    table = spark.createDataFrame(rows, schema).repartition(7)
    alone = spark.createDataFrame([(1000,), (1001,), (0,), (None,)], "conv_id long")
    key = lambda row: tuple((value is None, value) for value in row)
    found = sorted(map(tuple, prefix_tree(table, alone).collect()), key=key)
    assert found == sorted(expected(conversations), key=key)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_paths_leave_the_trie_where_they_differ():
    assert [fattest(0, 7), fattest(4, 7), fattest(5, 6), fattest(3, 9)] == [4, 6, 6, 8]
    draw, trie, seen = random.Random(5), PathTrie(), set()
    for number in range(400):
        letters = [draw.choice("ab") for _ in range(draw.randint(0, 40))]
        if number % 2 and seen:
            letters = list(draw.choice(sorted(seen))) + letters[:3]
        keys = [ROOT, *("".join(letters[:i + 1]).encode() for i in range(len(letters)))]
        node = trie.leave(keys)
        assert keys[trie.end[node]] == trie.keys[node][trie.end[node]]
        below = [i for i in range(len(trie.end)) if trie.parent[i] == node]
        assert not any(trie.end[i] < len(keys) and keys[trie.end[i]] == trie.keys[i][trie.end[i]] for i in below)
        trie.insert(keys, [0] * len(keys), number, 0, 0)
        seen.add("".join(letters))
