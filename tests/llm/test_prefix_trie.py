"""The tree of conversation beginnings against a direct count of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from postlens.llm import prefix_trie as tries

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path int"


def _nodes(conversations):
    """Every beginning of every conversation, counted in plain Python."""
    members, children = defaultdict(list), defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        size = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * size
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(k for k in ids if len(conversations[k]) == len(node))))
        yield (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
               leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("part_turns", [20, 1 << 18])
def test_equals_a_direct_count(spark, monkeypatch, part_turns):
    monkeypatch.setattr(tries, "PART_TURNS", part_turns)
    # conversations made up for the test: many begin alike, some are equal, one is long
    draw = random.Random(3)
    turns = [(role, text) for role in ("user", None) for text in ("a", "bé", "", None)]
    chats = {k: draw.choices(turns, [9, 3, 1, 1, 2, 1, 1, 1], k=draw.randint(1, 6)) for k in range(-3, 150)}
    chats |= {k: chats[5] for k in range(200, 260)} | {300: turns[:1] * 130}
    rows = [(k, place or None, *turn, "x", 7) for k, chat in chats.items() for place, turn in enumerate(chat)]
    rows += [(None, 0, "user", "of no conversation", "x", 7)]
    draw.shuffle(rows)
    data = spark.createDataFrame(rows, SCHEMA)
    silent = spark.createDataFrame([(1000,), (1,), (None,)], "conv_id long")
    got = sorted(map(tuple, tries.prefix_trie(data, silent).collect()), key=repr)
    plain = {k: [(role or "", text or "") for role, text in chat] for k, chat in chats.items()} | {1000: []}
    assert got == sorted(_nodes(plain), key=repr)


def test_without_conversations(spark):
    assert tries.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
