"""The prefix trie against dictionaries of all beginnings."""

from __future__ import annotations

import hashlib
import random

import pytest

from clinarc.llm import prefix_trie


def all_prefixes(rows):
    """Expected nodes of rows (conv_id, turn, role, text)."""
    turns = {}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: tuple(t[2:] for t in sorted(own)) for conv, own in turns.items()}
    members = {}
    for conv, own in whole.items():
        for depth in range(len(own) + 1):
            members.setdefault(own[:depth], []).append(conv)
    leaves, saved, children = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves.get(node) or 1
        saved[node] = saved.get(node, 0) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        if node:
            above = node[:-1]
            children[above] = children.get(above, 0) + 1
            leaves[above] = leaves.get(above, 0) + leaves[node]
            saved[above] = saved.get(above, 0) + saved[node]
    low = lambda node: min((c for c in members[node] if c is not None), default=None)
    out = []
    for node, convs in members.items():
        ends = sorted(c for c in convs if whole[c] == node and c is not None)
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        out.append((low(node), len(node), low(node[:-1]) if node else None, len(convs), children.get(node, 0), leaves[node], saved[node], digest))
    return sorted(out, key=str)


def found(spark, rows):
    # Columns beyond the four are ignored, whatever they are called.
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "conv_id long, turn long, role string, text string, turns string, node int")
    return sorted(map(tuple, prefix_trie.prefix_nodes(prefix_trie.turn_sequences(table)).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [200_000, 12])
def test_nodes_equal_those_of_dictionaries(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5" if shard_turns == 12 else "10000")
    rng = random.Random(shard_turns)
    # Made-up turns: half of the conversations are copies, most of the others share a beginning.
    rows = [(conv, turn, role, text) for conv in range(200, 280) for turn, (role, text) in enumerate([("user", "hello"), ("assistant", None)])]
    for conv in range(150):
        rows += [(conv, turn or None, rng.choice(["user", None]), rng.choice(["hello", "é", "", "bye" * 50])) for turn in range(rng.randrange(1, 6))]
    rows += [(500, turn, "user", "again") for turn in range(300)]
    rows += [(None, 1, "user", "hello"), (None, 2, "user", "hello")]
    try:
        assert found(spark, rows) == all_prefixes(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    assert found(spark, []) == []


def test_conversations_without_turns_belong_to_the_root(spark):
    table = spark.createDataFrame([(7, []), (5, [])], "conv_id long, turns array<struct<id: binary, chars: int>>")
    digest = hashlib.sha256(b"5,7").hexdigest()
    assert [tuple(row) for row in prefix_trie.prefix_nodes(table).collect()] == [(5, 0, None, 2, 0, 1, 0, digest)]


def test_many_children_with_scattered_numbers(spark):
    """Parents that share some of their next turns have to be packed between each other."""
    rows = [(100 * a + b, turn, "user", text) for a in range(40) for b in range(12) for turn, text in enumerate([f"open {a}", f"next {a * b % 97}"])]
    assert found(spark, rows) == all_prefixes(rows)
