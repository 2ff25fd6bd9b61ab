"""The conversation trie against plain dictionaries of prefixes, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from busflow.llm.prefix_trie import RadixNode, conversation_trie, insert, prefix_trie, turn_sequences
from tests.conftest import sf_dir

TURNS = "conv_id long, turn long, role string, text string, path string"


def _sorted_turns(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}


def _nodes(conversations):
    """Every node by its prefix; texts' lengths count as tokens."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in members:
        children[prefix[:-1]] += bool(prefix)
    for prefix, own in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(own) - 1) * len(prefix[-1][1]) if prefix else 0
    return sorted((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else -1, len(own), children[prefix], leaves[prefix],
                   saved[prefix], hashlib.sha256(",".join(map(str, ends[prefix])).encode()).hexdigest())
                  for prefix, own in members.items())


def _collected(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def test_radix_tree_keeps_all_keys_in_order():
    rnd = random.Random(1)
    keys = {bytes(rnd.choices(range(256), k=rnd.randint(0, 3))) for _ in range(20_000)} | {b"\x01" * 40, b"\x01" * 50}
    root = RadixNode()
    for key in rnd.sample(sorted(keys), len(keys)):
        insert(root, key, key)
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.value is not None:
            found.append(node.value)
        todo += [child for _, child in node.branches()][::-1]
    assert found == sorted(keys)


@pytest.mark.parametrize("partitions", ["1", "60"])
def test_trie_equals_a_dictionary_of_prefixes(spark, partitions):
    rnd = random.Random(2)
    rows = [(c, t, rnd.choice(["user", "assistant", None]), rnd.choice(["a", "bb", "ccc é🙂", "", None]), "x")
            for c in range(400) for t in range(rnd.randint(1, 6))]
    rows += [(c, t, "user", "same", None) for c in range(1000, 1500) for t in range(3)]  # many copies
    rows += [(2000 + k, t, "user", "long", None) for k in range(5) for t in range(200 + k)]  # each goes on where one ends
    rows += [(3000, None, "user", "x" * 100_000, None), (3000, None, None, None, None), (None, 1, "user", "lost", None)]
    rows += rows[:20]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.createDataFrame(rows, TURNS)
        assert _collected(prefix_trie(turn_sequences(df))) == _nodes(_sorted_turns(rows))
        assert prefix_trie(turn_sequences(df.limit(0))).count() == 0
        empty = spark.createDataFrame([(5, []), (3, [])], "conv_id long, turns array<string>")
        assert _collected(prefix_trie(empty)) == _nodes({5: [], 3: []})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_conversations_branch_off_the_first_of_their_family(spark, data):
    folder = sf_dir(data)
    own = _sorted_turns(spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect())
    rebuilt = {}
    for c, turns in own.items():
        taken = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = own.get(c - c % 100, [])[:taken] + turns[taken:]
    assert _collected(conversation_trie(spark, folder)) == _nodes(rebuilt)
