"""The prefix trie against every prefix counted by itself, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bevmart.llm.tries import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def rows(seed: int, conversations: int) -> list[tuple]:
    """Conversations of a few different turns, many of them equal, one very long, and odd ones."""
    rng = random.Random(seed)
    made = []
    for conv_id in range(conversations):
        turns = ["opening"] * 3 if conv_id % 3 == 0 else [rng.choice(["a", "b", "É<|", ""]) for _ in range(rng.randrange(1, 7))]
        made += [(conv_id * 9_007_199_254, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(turns)]
    made += [(-5, n, "user", "a") for n in range(300)]
    return made + [(-7, None, None, None), (-7, 0, "user", "a"), (-7, 0, "user", "a"), (None, 0, "user", "a"), (-8, 0, "", "")]


def expected(rows: list[tuple], ids: list[int]) -> list[tuple]:
    turns = {i: [] for i in ids}
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, of in turns.items():
        for d in range(len(of) + 1):
            members[tuple(of[:d])].append(conv_id)
            if d:
                children[tuple(of[:d - 1])].add(tuple(of[:d]))
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(i) for i in sorted(members[node]) if len(turns[i]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_every_prefix_is_a_node(spark, coalesce):
    made, ids = rows(3, 400), [-100, -5, 10**15]
    turns = spark.createDataFrame(made, "conv_id long, turn long, role string, text string").repartition(5)
    turns = turns.withColumns({c: F.lit("x") for c in ("path", "of", "part", "n", "place", "key", "depth")})
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)  # without, the sorted order is cut into many stretches
    try:
        found = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).select(*COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted([tuple(r) for r in found], key=lambda r: r[:2]) == expected(made, ids)


def test_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    root, = prefix_trie(turns, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves) == (3, 0, None, 1, 0, 1)
