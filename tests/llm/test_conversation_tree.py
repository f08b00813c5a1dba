"""Trees of made-up chat turns against a plain dictionary of beginnings."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tarmac.llm import conversation_tree
from tarmac.llm.conversation_tree import DoubleArray

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, name string"


def plain_tree(conversations):
    """The same figures from one pass over all beginnings."""
    members = {}
    for conv, turns in conversations:
        told = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(told) + 1):
            members.setdefault(told[:depth], []).append((conv, len(told) == depth))
    smallest = lambda node: min((c for c, _ in members[node] if c is not None), default=None)
    children = dict.fromkeys(members, 0)
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, own in members.items():
        ends = sha256(",".join(map(str, sorted(c for c, last in own if last and c is not None))).encode()).hexdigest()
        parent = smallest(node[:-1]) if node else None
        rows.append((smallest(node), len(node), parent, len(own), children[node], leaves[node], saved[node], ends))
    return sorted(rows, key=str)


def made_up_chats(count=400):
    rng = random.Random(11)
    say = lambda: (rng.choice(["user", "assistant", None, ""]), rng.choice(["yes", "no", "né", "", None, "a longer reply", str(rng.random())]))
    chats = [(None, [("user", "hi")]), (3, None), (3, []), (99_999_999, [("user", "hi")])]
    chats.append((70_000, [("user", f"turn {n}") for n in range(150)]))
    chats.append((70_001, [("user", f"turn {n}") for n in range(150)] + [("user", "more")]))
    for conv in range(10, 10 + count):
        shared = rng.choice(chats)[1] or []
        chats.append((conv, [*shared[: rng.randrange(8)], *(say() for _ in range(rng.choice([0, 0, 1, 2, 5])))]))
    return chats


@pytest.mark.parametrize(("turns", "first_turns", "partitions"), [(1 << 18, 32, 8), (6, 32, 8), (1, 1, 3), (40, 2, 40)])
def test_tree_equals_plain_one(spark, monkeypatch, turns, first_turns, partitions):
    monkeypatch.setattr(conversation_tree, "RANGE_TURNS", first_turns)
    monkeypatch.setattr(conversation_tree, "LISTED_IDS", 64)
    grow, chats = conversation_tree._grow, made_up_chats()

    def small_tries(batches):
        conversation_tree.TRIE_TURNS = turns
        return grow(batches)

    monkeypatch.setattr(conversation_tree, "_grow", small_tries)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        given = spark.createDataFrame([(*chat, "x", "y") for chat in chats], SCHEMA).repartition(5)
        found = conversation_tree.conversation_tree(given).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert sorted(map(tuple, found), key=str) == plain_tree(chats)


def test_empty_table(spark):
    assert conversation_tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_leads_to_every_sequence():
    rng = random.Random(2)
    told = sorted({tuple(rng.choices(range(200), k=rng.randrange(6))) for _ in range(3000)})
    sizes = np.array([len(t) for t in told])
    ids, starts = np.array([i for t in told for i in t]), np.cumsum(sizes) - sizes
    trie = DoubleArray(ids, starts, sizes)
    states = {}
    for sequence in told:
        state = 0
        for depth, number in enumerate(sequence, 1):
            child = trie.base[state] + number
            assert trie.check[child] == state
            assert states.setdefault(child, sequence[:depth]) == sequence[:depth]
            state = child
    assert len(states) < len(trie.check) < 8 * len(states)
