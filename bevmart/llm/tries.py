"""The trie of conversation prefixes: which openings conversations share, and what caching them would save.

Equal conversations are counted first, so only distinct ones are sorted. Sorted
neighbours share the longest prefixes. Their shared lengths are edges, taken
from the longest to the shortest: each edge unites two groups of conversations,
and every union makes a branching node where the groups part. Tasks do this on
stretches of the sorted order. A stretch's first and last conversation may
share prefixes with other stretches, so nodes on these two paths stay open:
they are contracted to counts, which are merged by prefix at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bevmart.llm.chats import turns_in_order
from bevmart.llm.common import stored
from bevmart.runtime import broadcast_if_small, ship_package

# A turn in a path: the checksum of role and text, then the text's bytes. Equal turns have equal entries.
ENTRY, KEY = 24, 16
# Turns of a stretch, about 100 bytes of a worker's memory each.
STRETCH_TURNS = 1_000_000
NOTHING = hashlib.sha256(b"").hexdigest()

NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved long, bytes long, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """Each distinct conversation once: path, conv_id (the smallest), n_convs, ends.

    ``ends`` is the SHA-256 of the ids of all conversations that are equal to it,
    ascending, with commas between. ``conversations`` lists the ids of all
    conversations, where some have no turns.
    """
    ship_package(turns.sparkSession)
    placed = turns_in_order(turns, **columns)
    entry = F.concat(F.unhex(F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text").cast("binary"))),
                     F.unhex(F.lpad(F.hex(F.octet_length("text").cast("long")), 2 * (ENTRY - KEY), "0")))
    paths = placed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", entry.alias("entry")))).getField("entry").alias("entries"))
    paths = paths.select("conv_id", F.unhex(F.array_join(F.transform("entries", F.hex), "")).alias("path"))
    if conversations is not None:
        ids = conversations.select(F.col(conversations.columns[0]).cast("long").alias("conv_id")).where("conv_id IS NOT NULL")
        paths = paths.unionByName(ids.select("conv_id", F.unhex(F.lit("")).alias("path"))).groupBy("conv_id").agg(F.max("path").alias("path"))
    paths = stored(paths.withColumn("of", F.md5("path")), "paths")

    # Lists of ids of at most 65536 each, so that a very common conversation is put together in many tasks.
    lists = paths.groupBy("of", F.expr("conv_id DIV 65536").alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"), F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n"))

    def joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        each = (row for frame in frames for row in zip(frame["of"], frame["least"], frame["n"], frame["ids"]))
        found = []
        for of, group in groupby(each, itemgetter(0)):
            _, least, n, ids = next(group)
            sums = hashlib.sha256(ids.encode())
            for _, _, more, ids in group:
                sums.update(b"," + ids.encode())
                n += more
            found.append((of, least, n, sums.hexdigest()))
            if len(found) == 10_000:
                yield pd.DataFrame(found, columns=["of", "conv_id", "n_convs", "ends"])
                found = []
        yield pd.DataFrame(found, columns=["of", "conv_id", "n_convs", "ends"])

    ends = lists.repartition("of").sortWithinPartitions("of", "part").mapInPandas(joined, "of string, conv_id long, n_convs long, ends string")
    # the smallest of equal conversations brings the path
    return ends.join(paths.select("conv_id", "path"), "conv_id").select("path", "conv_id", "n_convs", "ends")


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    most = min(len(a), len(b)) // ENTRY
    n = 0
    while n < most and a[n * ENTRY:(n + 1) * ENTRY] == b[n * ENTRY:(n + 1) * ENTRY]:
        n += 1
    return n


class _Forest:
    """All trie nodes of one stretch of sorted, distinct conversations."""

    def __init__(self, paths: list[bytes], ids: list[int], counts: list[int], ends: list[str]):
        self.paths, self.ends, self.nodes = paths, ends, []
        count = len(paths)
        self.root = list(range(count))  # union-find over conversations
        self.first, self.last = list(range(count)), list(range(count))
        self.least, self.n = list(ids), list(counts)
        self.depth = [len(path) // ENTRY for path in paths]  # of the group's top node
        self.children, self.leaves, self.saved = [0] * count, [0] * count, [0] * count
        self.waiting = [[] for _ in paths]  # the top node's closed children, whose parent's smallest member isn't known yet
        self.final = [i for i in range(count)]  # the conversation that ends at the top node, or -1
        self.keys = {i: self._prefix_keys(paths[i]) for i in {0, count - 1}}

    @staticmethod
    def _prefix_keys(path: bytes) -> list[bytes]:
        keys = [bytes(KEY)]
        for at in range(0, len(path), ENTRY):
            keys.append(hashlib.md5(keys[-1] + path[at:at + ENTRY]).digest())
        return keys

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def _raise(self, g: int, depth: int) -> None:
        """Give out a group's nodes below ``depth`` and leave it with a top node there."""
        path = self.paths[self.first[g]]
        edge = 0 if self.first[g] == 0 else len(self.paths) - 1 if self.last[g] == len(self.paths) - 1 else None
        while self.depth[g] > depth:
            d, end = self.depth[g], self.final[g]
            size = int.from_bytes(path[d * ENTRY - ENTRY + KEY:d * ENTRY], "big")
            ends = NOTHING if end < 0 else self.ends[end]
            if edge is None:
                self.leaves[g] = self.leaves[g] or 1
                self.saved[g] += (self.n[g] - 1) * size
                node = [None, None, self.least[g], d, None, self.n[g], self.children[g], self.leaves[g], self.saved[g], size, ends]
                self._adopt(g, self.least[g])
                self.waiting[g], self.children[g] = [node], 1
            else:
                self._open(g, d, size, ends, self.keys[edge])
            self.depth[g], self.final[g] = d - 1, -1

    def _adopt(self, g: int, parent: int | None, key: bytes | None = None) -> None:
        for node in self.waiting[g]:
            node[1], node[4] = key, parent
            self.nodes.append(node)
        self.waiting[g] = []

    def _open(self, g: int, d: int, size: int, ends: str, keys: list[bytes]) -> None:
        """Give out what this stretch knows of a node that others may share; its open children are counted later."""
        self.nodes.append([keys[d], keys[d - 1] if d else None, self.least[g], d, None, self.n[g], self.children[g],
                           self.leaves[g], self.saved[g], size, ends])
        self._adopt(g, None, keys[d])
        self.children[g] = self.leaves[g] = self.saved[g] = 0

    def _unite(self, a: int, b: int, depth: int) -> None:
        for g in (a, b):
            self._raise(g, depth)
        if len(self.waiting[a]) < len(self.waiting[b]):
            self.waiting[a], self.waiting[b] = self.waiting[b], self.waiting[a]
        self.waiting[a] += self.waiting[b]
        self.waiting[b] = []
        self.root[b] = a
        self.last[a] = self.last[b]
        self.least[a] = min(self.least[a], self.least[b])
        self.final[a] = max(self.final[a], self.final[b])
        for sums in (self.n, self.children, self.leaves, self.saved):
            sums[a] += sums[b]

    def made(self) -> list[list]:
        shared = np.array([_shared_turns(a, b) for a, b in zip(self.paths, self.paths[1:])], dtype=np.int64)
        for edge in np.argsort(-shared, kind="stable").tolist():
            self._unite(self._find(edge), self._find(edge + 1), int(shared[edge]))
        top = self._find(0)
        self._raise(top, 0)
        self._open(top, 0, 0, NOTHING if self.final[top] < 0 else self.ends[self.final[top]], self.keys[0])
        return self.nodes


def _stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in NODE.split(", ")]
    held, turns = [], 0

    def made() -> pd.DataFrame:
        rows = pd.concat(held)
        nodes = _Forest(*[rows[c].tolist() for c in ("path", "conv_id", "n_convs", "ends")]).made()
        # as objects, or pandas would turn ids beside a null into floats
        return pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in zip(names, zip(*nodes))})

    for frame in frames:
        held.append(frame)
        turns += int(frame["path"].map(len).sum()) // ENTRY + len(frame)
        if turns > STRETCH_TURNS:
            yield made()
            held, turns = [], 0
    if turns:
        yield made()


def _summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each open node's figures to its parent's; nodes come deepest first."""
    below: dict[bytes, list[int]] = {}
    for frame in frames:
        children, leaves, saved = [], [], []
        for key, parent, n, size, *own in zip(*[frame[c] for c in ("key", "parent_key", "n_convs", "bytes", "n_children", "n_leaves", "saved")]):
            more = below.pop(key, (0, 0, 0))
            found = [a + b for a, b in zip(own, more)]
            found[1] = found[1] or 1
            found[2] += (n - 1) * size
            if parent is not None:
                sums = below.setdefault(parent, [0, 0, 0])
                for i, value in enumerate((1, found[1], found[2])):
                    sums[i] += value
            for values, value in zip((children, leaves, saved), found):
                values.append(value)
        yield frame.assign(n_children=children, n_leaves=leaves, saved=saved)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row for each distinct beginning of a conversation, of any number of turns.

    conv_id (the smallest conversation that begins so) and depth (turns) name a
    node; parent_conv_id, n_convs, n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (bytes of text that a cache of prefixes saves in its
    subtree: a node's text for all its conversations but one) and ends_sha256
    (of the ids of conversations that end there, ascending, comma-joined).

    Order and null turns are as in ``turns_in_order``; turns without a
    conversation id belong to none and don't count. ``conversations`` may list
    all ids, for conversations without turns. Conversation ids are whole
    numbers. A conversation's turns take 24 bytes each in one row. Without any
    conversation there is no node, not even the root. ``columns`` names the
    columns of ``turns``, as for ``turns_in_order``.
    """
    paths = conversation_paths(turns, conversations, **columns)
    nodes = stored(paths.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(_stretches, NODE), "trie")
    # Two paths a stretch: few rows, merged by prefix, then summed from the deepest up in one task.
    merged = nodes.where("key IS NOT NULL").groupBy("key", "parent_key", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
        F.coalesce(F.max(F.when(F.col("ends") != NOTHING, F.col("ends"))), F.lit(NOTHING)).alias("ends"))
    shape = "key binary, parent_key binary, depth long, bytes long, conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string"
    merged = stored(merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInPandas(_summed, shape), "open-nodes")
    parents = broadcast_if_small(merged.select(F.col("key").alias("of"), F.col("conv_id").alias("least")))
    both = nodes.where("key IS NULL").drop("key").unionByName(merged.drop("key"), allowMissingColumns=True)
    return both.join(parents, F.col("parent_key") == F.col("of"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "least").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
