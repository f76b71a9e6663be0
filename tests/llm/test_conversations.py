"""The conversation trie against one built turn by turn in Python, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

from feedtables.llm import conversation_tries
from feedtables.llm.conversation_tries import build_trie, with_end_digests

TURNS = "conv_id bigint, turn bigint, role string, text string, node string"


def expected(conversations):
    """Every prefix with its figures; ``conversations`` maps an id to its (role, text) turns."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    children, leaves, saved = {}, {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((
        min(found), len(node), min(members[node[:-1]]) if node else -1, len(found), len(children.get(node, [])), leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node)).encode()).hexdigest(),
    ) for node, found in members.items())


def built(spark, rows, more=()):
    turns = spark.createDataFrame(rows, TURNS)
    nodes = with_end_digests(*build_trie(turns, spark.createDataFrame([(c,) for c in more], "conv_id bigint")))
    return sorted((
        r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"],
        r["n_leaves"], r["saved_chars"], r["ends_sha256"],
    ) for r in nodes.collect())


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    # Small pieces and chunks, so that conversations and lists of ids are cut.
    monkeypatch.setattr(conversation_tries, "PIECE", 3)
    monkeypatch.setattr(conversation_tries, "CHUNK", 4)
    rng = random.Random(3)
    conversations = {}
    for c in range(60):
        start = conversations[rng.randrange(c)] if c and rng.random() < 0.8 else []
        kept = start[: rng.randint(0, len(start))]
        conversations[c] = kept + [(rng.choice("ua"), rng.choice(["x", "yy", "é" * 5, ""])) for _ in range(rng.randint(0, 5))]
    conversations[60] = conversations[61] = [("u", "same")] * 30
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert built(spark, rows, conversations) == expected(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [
        (1, None, "u", "first", None), (1, 5, "u", "b", None), (1, 5, "a", "b", None), (1, 5, "a", "b", None),
        (2, 0, None, None, None), (None, 0, "u", "nobody", None),
    ]
    assert built(spark, rows) == expected({1: [("u", "first"), ("a", "b"), ("a", "b"), ("u", "b")], 2: [("", "")]})


def test_no_conversations(spark):
    assert built(spark, []) == []
    assert built(spark, [], [7, 5]) == expected({5: [], 7: []})
