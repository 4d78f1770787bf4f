"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. To find all pairs within a few bits without
comparing all pairs, fingerprints are embedded by their bit counts: the word
is cut into 32 segments of two bits, and each becomes the number of its bits
that are set. The Manhattan distance of two such points never exceeds the bit
distance of the fingerprints, so it serves as a lower bound. The points are
joined on a grid: the 32 dimensions form blocks, and points within the
distance differ in at most ``distance`` of them, so all others agree exactly.
There is one grid for each choice of that many blocks, its cells are the
points' coordinates in these, and only points in one cell are compared: first
by the bound, then bit by bit. A larger corpus gets more blocks, which make
more grids of much finer cells, so that cells don't fill up as it grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bevmart.llm.common import stored, with_row_keys
from bevmart.llm.components import smallest_reachable

SEED = 42
# Rows of one grid cell that a task compares with one another; larger cells are cut into chunks of this size.
CELL_ROWS = 4096
# Placing a fingerprint in one more grid costs about as much as comparing it so many times.
PLACING = 1000


def _fingerprint(text: str | None, words: int) -> int:
    """SimHash over the hashes of all runs of ``words`` words; a shorter text is one run, an empty one gives 0."""
    # bytes.lower and bytes.split know ASCII only: A-Z, and blank with tab to carriage return.
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = max(1, len(tokens) - words + 1)
    last = ends[min(words, len(tokens)) - 1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:runs].tolist(), last.tolist())])
    octets = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, runs, 1 << 16):
        counts += np.unpackbits(octets[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > runs).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int) -> Column:
    """The 64-bit fingerprint of a text as a signed long, over its runs of ``words`` words.

    A-Z count as lower case; words are separated by blanks and tab to carriage
    return; runs that repeat count as often as they occur.
    """

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def _embedded(prints: np.ndarray) -> np.ndarray:
    """Bit counts of the 32 two-bit segments, each written as so many ones.

    Written so, the bits in which two points differ are their Manhattan distance.
    """
    low = np.uint64(0x5555555555555555)
    a, b = prints & low, (prints >> np.uint64(1)) & low
    return (a | b) | ((a & b) << np.uint64(1))


def comparisons(count: int, distance: int, blocks: int) -> float:
    """Expected comparisons for each of ``count`` random fingerprints, over all grids of so many blocks."""
    # Two random bits have 0, 1 or 2 ones with chances 1/4, 1/2, 1/4, so two segments agree with chance 3/8.
    agree = blocks - distance
    return comb(blocks, agree) * count * (3 / 8) ** (32 * agree / blocks)


def blocks_for(count: int, distance: int) -> int:
    """The number of blocks that makes placing and comparing ``count`` fingerprints cheapest."""
    return min(range(distance + 2, max(distance + 3, 17)),
               key=lambda blocks: PLACING * comb(blocks, distance) + comparisons(count, distance, blocks))


def _grids(distance: int, blocks: int) -> list[np.uint64]:
    """A mask for each choice of ``blocks`` - ``distance`` blocks of segments, with the bits of all of them."""
    masks = [sum(3 << (2 * int(s)) for s in block) for block in np.array_split(np.arange(32), blocks)]
    return [np.uint64(sum(chosen)) for chosen in combinations(masks, blocks - distance)]


def _linked_pairs(cells: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``distance`` bits among rows of the same cell; rows come sorted by cell."""
    points = _embedded(prints)
    left = np.arange(len(cells))
    step = 1
    while True:
        left = left[left + step < len(cells)]
        left = left[cells[left] == cells[left + step]]
        if not len(left):
            return
        near = left[np.bitwise_count(points[left] ^ points[left + step]) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
        if len(near):
            yield prints[near], prints[near + step]
        step += 1


def _forest(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The same groups with fewer links: each value linked to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate([np.concatenate(side) for side in zip(*pairs)]), return_inverse=True)
    a, b = ends[:len(ends) // 2], ends[len(ends) // 2:]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, least)
            np.minimum.at(new, label[side], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[label[moved]], nodes[moved]


def near_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits of one another into groups.

    ``prints`` has one column ``fingerprint`` without repeats. Within a task,
    links that only repeat a connection are left out, so a dense group gives
    about one link for each member and grid, not one for each pair.
    """
    grids = _grids(distance, blocks_for(prints.count(), distance))

    def cells_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            points = _embedded(own)
            for number, mask in enumerate(grids):
                yield pd.DataFrame({"grid": np.int32(number), "cell": (points & mask).view(np.int64), "fingerprint": own.view(np.int64)})

    placed = stored(prints.mapInPandas(cells_of, "grid int, cell long, fingerprint long"), "grid-cells")

    # A crowded cell is cut into chunks, and every two chunks meet in a task of their own.
    crowded = stored(placed.groupBy("grid", "cell").count().where(F.col("count") > CELL_ROWS).select(
        "grid", "cell", F.ceil(F.col("count") / (CELL_ROWS // 2)).cast("int").alias("chunks")), "crowded-cells")
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    meetings = F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                    lambda other: F.least(chunk, other) * F.col("chunks") + F.greatest(chunk, other)))
    dealt = placed.join(crowded, ["grid", "cell"], "left").withColumn("meeting", F.explode(meetings))
    dealt = dealt.select(F.xxhash64("grid", "cell", "meeting").alias("cell"), "fingerprint")
    dealt = dealt.repartition("cell").sortWithinPartitions("cell")

    def links_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"cell": np.empty(0, np.int64), "fingerprint": np.empty(0, np.int64)})
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            whole = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1])) if len(rows) else 0
            yield from links_in(rows[:whole])
            rest = rows[whole:]
        yield from links_in(rest)

    def links_in(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        found, held = [], 0
        for pair in _linked_pairs(rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), distance):
            found.append(pair)
            held += len(pair[0])
            if held > 1 << 20:
                found = [_forest(found)]
                held = len(found[0][0])
        if found:
            a, b = _forest(found)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.mapInPandas(links_of, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int, distance: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (signed long), component_id.

    Documents are linked if their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest id reachable over links, the
    document's own included. All null and empty texts have fingerprint 0 and
    so belong together. Equal fingerprints are compared once, however many
    documents have them. Repeated rows come back repeated; a row with a null
    id gets its group's smallest id, or null if the group has no other. Other
    columns are not read; an empty table gives an empty result.
    """
    marked = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), words).alias("fingerprint")), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    groups = smallest_reachable(classes, "fingerprint", "first_id", near_prints(classes.select("fingerprint"), distance))
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("smallest").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int, distance: int,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` less near duplicates: of each group, one row with the smallest id stays.

    Rows are told apart by keys of their own, so of rows that share an id or
    have none, one stays too; a row without an id stays only if no row of its
    group has one.
    """
    rows = with_row_keys(docs, "key of a row")
    own = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("key of a row").alias("key"))
    found = near_duplicates(rows.select(own.alias("doc_id"), F.col(text_col).alias("text")), words, distance)
    extra = found.where("doc_id <> component_id").select(F.col("doc_id.key").alias("key of an extra row"))
    return rows.join(extra, F.col("key of a row") == F.col("key of an extra row"), "left_anti").drop("key of a row")
