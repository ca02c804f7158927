"""The tree of shared beginnings against a plain version that lists all beginnings."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from offerlake.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node_a long, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    rows = set()
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(y[:-1] == x and y for y in members)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(x) == len(node) + 1 for x in below)
        rows.add((min(own), len(node), parent, len(own), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(count: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations invented for the test: few different turns, so that many beginnings are shared."""
    random = np.random.default_rng(4)
    found = {}
    for number in range(-3, count):
        shared = [("user", f"say {x}" * int(x)) for x in random.integers(0, 3, random.integers(0, 4))]
        found[number] = shared + [("assistant", f"own  words {number} {i}") for i in range(random.integers(0, 3))]
    # One conversation that very many repeat, one long one, and one text with turns of its own role.
    return found | {1000 + i: found[5] + [("user", "the same")] * 4 for i in range(150)} | {2000: [("", "x")] * 300, 2001: [("x", "")] * 2}


def test_equals_plain_version(spark):
    conversations = made_up(120)
    rows = [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    np.random.default_rng(1).shuffle(rows)
    turns = spark.createDataFrame([(int(c), int(i), r or None, t or None, 1, "x") for c, i, r, t, *_ in rows] + [(None, 1, "user", "no id", 1, "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    wanted = plain_trie(conversations)
    # The small sketch has several parts, and takes most beginnings for possibly shared ones.
    for most_cells in (1 << 29, 3000):
        found = [tuple(row) for row in conversation_trie(turns, ids, most_cells=most_cells).collect()]
        assert len(found) == len(wanted) and set(found) == wanted


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).count() == 0
    ids = spark.createDataFrame([(4,), (None,), (4,), (2,)], "conv_id long")
    (root,) = conversation_trie(empty, ids).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())
    # Turns without numbers come first, and turns of equal number are in the same order in every conversation.
    turns = [(c, n, "user", t, 0, "") for c in (1, 2) for n, t in ((1, "a"), (1, "b"), (None, "c"), (1, "a"))]
    rows = conversation_trie(spark.createDataFrame(turns[:4] + turns[:3:-1], SCHEMA)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in rows) == [(d, 2) for d in range(5)]
