"""The trie of openings equals one built by comparing all openings; sums equal direct ones."""

import hashlib
import random

import numpy as np

from aeflow.llm import prefix_trie, tree_rollup

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    """Every distinct opening with its counts, from {conv_id: [(role, text), ...]}."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    found = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q and q != p)]
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        found.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=repr)


def trie_of(spark, conversations):
    rows = [(c, t, *said, "x") for c, turns in conversations.items() for t, said in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_trie(turns, ids).collect()), key=repr)


def test_trie_equals_all_openings(spark, monkeypatch):
    # Turns made up for the test: few different ones, so that conversations share openings of many lengths.
    rng = random.Random(2)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(7))] for c in range(900, 1060)}
    long = [("u", str(i % 7)) for i in range(120)]
    conversations |= {5: long, 6: long[:90] + [("a", "end")], 7: long, 8: [("a", "")] * 60}
    want = expected(conversations)
    assert trie_of(spark, conversations) == want
    monkeypatch.setattr(tree_rollup, "PIECE_NODES", 30)  # Spark splits the larger pieces
    assert trie_of(spark, conversations) == want


def test_null_and_repeated_turns(spark):
    rows = [(1, None, "u", "a"), (1, 0, None, "b"), (1, 0, None, "b"), (2, 3, "u", "a"), (2, 9, "", "b"), (None, 1, "u", "a"), (3, 1, "u", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long")
    got = sorted(map(tuple, prefix_trie.prefix_trie(turns, ids).collect()), key=repr)
    assert got == expected({1: [("u", "a"), ("", "b"), ("", "b")], 2: [("u", "a"), ("", "b")], 3: [("u", "")], 4: []})
    assert prefix_trie.prefix_trie(turns.limit(0), ids.limit(0)).collect() == []


def test_sums_by_centroids_equal_direct_sums():
    rng = random.Random(3)
    for shape in (lambda i: i - 1, lambda i: 0, lambda i: rng.randrange(-1, i), lambda i: (i - 1) // 2):
        parents = [-1] + [shape(i) for i in range(1, 400)]
        values = np.array([[rng.randrange(100), 1] for _ in parents])
        want = values.copy()
        for i in range(len(parents) - 1, 0, -1):
            if parents[i] >= 0:
                want[parents[i]] += want[i]
        assert (tree_rollup.sums_by_centroids(parents, values) == want).all()
