"""The trie of conversations against one built turn by turn."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from lakeloom.llm import prefix_trie
from lakeloom.llm.prefix_trie import list_digests

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, parent string"


def trie(conversations):
    """Every node's values by (conv_id, depth); conversations: id -> list of (role, text)."""
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(conversations):
        path = tuple(conversations[c])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        words = len([w for w in node[-1][1].encode().split() if w]) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * words
    return {
        (min(convs), len(node)): (
            min(members[node[:-1]]) if node else None,
            len(convs),
            len(children[node]) if node in children else 0,
            leaves[node],
            saved[node],
            sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def found(spark, rows):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    digest = F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256))
    got = nodes.join(list_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest
    )
    return [tuple(r) for r in got.collect()]


def test_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", 7)  # several shards share their beginnings
    rng = random.Random(8)
    # Turns made up for the test.
    said = [("user", "hello there"), ("user", ""), ("", "hello there"), ("assistant", "a\x0bb  c"), ("user", "no\xa0break")]
    conversations = {i: [rng.choice(said[: 1 + d % 4]) for d in range(rng.randrange(7))] for i in range(-20, 120)}
    conversations |= {i: [("system", "be brief"), ("user", str(i % 30))] for i in range(500, 600)}
    conversations[700] = [("user", "again")] * 900
    conversations[701] = [("user", "again")] * 899 + [("user", "x " * 100_000)]
    got = found(spark, [(k, v, 1, "x") for k, v in conversations.items()])
    assert len(got) == len({r[:2] for r in got})
    assert {r[:2]: r[2:] for r in got} == trie(conversations)


def test_odd_conversations(spark):
    hello = [("user", "hello")]
    rows = [(None, hello), (1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (5, hello), (5, hello)]
    got = found(spark, [(*r, 1, "x") for r in rows])
    assert {r[:2]: r[2:] for r in got} == trie({1: [], 2: [], 3: [("", "")], 4: [("", "")], 5: hello})
    assert found(spark, []) == []
