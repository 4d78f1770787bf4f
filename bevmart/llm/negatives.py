"""Hard negatives: rows that score nearly as high as an anchor's positives, but have another label.

Vectors lie in blocks of rows, one array for each dimension. For an anchor, a
block's dimensions are read from the anchor's largest component to its smallest.
What the dimensions still unread can add at least and at most is known from
their extremes in the block, so after each step rows that can't be in the
result any more leave the list of candidates. Few rows are scored in full, and
the result is exact.

The first scan finds each anchor's positives, which set the windows of scores
that the second scan fills.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.llm.common import stored
from bevmart.runtime import ship_package

# Rows of a block, and anchors that travel to a block together.
BLOCK_ROWS, ANCHORS = 4096, 256
# Blocks are searched in about this many tiles, and in more once a tile would hold over TILE_BLOCKS blocks.
TILES, TILE_BLOCKS = 128, 8


def vector_blocks(vectors: DataFrame, scale: int, anchor: Column, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Usable rows, dealt to blocks by a hash of their ids: block (from 0), ids, labels, is_anchor, dims."""
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & F.coalesce(finite, F.lit(False)))
    count, = rows.agg(F.count(F.lit(1))).first()
    rows = rows.select(
        F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(count // BLOCK_ROWS + 1)).alias("block"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"))

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        each = (row for frame in frames for row in zip(*[frame[c] for c in ("block", "id", "label", "is_anchor", "vector")]))
        for number, group in groupby(each, itemgetter(0)):
            _, ids, labels, is_anchor, made = zip(*[next(same) for _, same in groupby(group, itemgetter(1))])
            dims = np.zeros((max(map(len, made)), len(ids)))
            for column, vector in enumerate(made):
                dims[:len(vector), column] = vector
            yield pd.DataFrame({"block": [number], "ids": [ids], "labels": [labels], "is_anchor": [is_anchor], "dims": [dims.tobytes()]})

    made = rows.repartition("block").sortWithinPartitions("block", "id", "label", "vector").mapInPandas(
        blocks, "block long, ids array<long>, labels array<long>, is_anchor array<boolean>, dims binary")
    return stored(made, "vector-blocks")


class Block:
    """Rows of vectors, one array for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, dims: np.ndarray):
        self.ids, self.labels, self.dims = ids, labels, dims
        self.least, self.most = dims.min(axis=1), dims.max(axis=1)

    def scan(self, vector: np.ndarray, rows: np.ndarray, possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Candidates among ``rows`` and their scores against ``vector``.

        ``possible`` gets the least and the most that each candidate can still
        score, and says which remain.
        """
        vector = vector[:len(self.dims)]
        order = np.argsort(-np.abs(vector), kind="stable")
        order = order[:np.count_nonzero(vector)]
        ends = vector[order] * self.least[order], vector[order] * self.most[order]
        rest = [np.append(np.cumsum(np.array(x)[::-1])[::-1], 0.0) for x in (np.minimum(*ends), np.maximum(*ends))]
        scores, at = np.zeros(len(rows)), 0
        whole = len(rows) == len(self.ids)
        while len(rows) and at < len(order):
            until = at + max(4, (len(order) - at) // 2)  # half of what remains at a time
            for d in order[at:until]:
                scores += vector[d] * (self.dims[d] if whole else self.dims[d][rows])
            at = min(until, len(order))
            keep = possible(scores + rest[0][at], scores + rest[1][at])
            if not keep.all():
                rows, scores, whole = rows[keep], scores[keep], False
        if not len(order) and len(rows):
            keep = possible(scores, scores)
            rows, scores = rows[keep], scores[keep]
        return rows, scores


def _best(values: np.ndarray, count: int) -> float:
    """The value that ``count`` of ``values`` reach, or minus infinity."""
    return np.partition(values, len(values) - count)[len(values) - count] if len(values) >= count else -np.inf


def positives_in(block: Block, anchor: int, label: int, vector: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The best rows of a block with the anchor's label, but itself: (id, score)."""
    rows = np.flatnonzero((block.labels == label) & (block.ids != anchor))
    rows, scores = block.scan(vector, rows, lambda least, most: most >= _best(least, count))
    first = np.lexsort((block.ids[rows], -scores))[:count]
    return list(zip(block.ids[rows][first].tolist(), scores[first].astype(np.int64).tolist()))


def negatives_in(block: Block, label: int, vector: np.ndarray, windows: list[tuple[float, float]], count: int) -> list[list[tuple[int, int]]]:
    """For each window (least, most) of scores, the best rows of a block in it with another label: (id, score)."""
    some = [w for w in set(windows) if w[0] <= w[1]]
    if not some:
        return [[] for _ in windows]
    bottom, top = min(a for a, _ in some), max(b for _, b in some)

    def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        near = (most >= bottom) & (least <= top)
        if np.count_nonzero(near) <= count:
            return near
        keep = np.zeros(len(near), dtype=bool)
        at = np.flatnonzero(near)
        least, most = least[at], most[at]
        for a, b in some:
            enough = _best(least[(least >= a) & (most <= b)], count)
            keep[at[(most >= max(a, enough)) & (least <= b)]] = True
        return keep

    rows, scores = block.scan(vector, np.flatnonzero(block.labels != label), possible)
    order = np.lexsort((block.ids[rows], -scores))
    ids, scores = block.ids[rows][order], scores[order].astype(np.int64)
    found = []
    for a, b in windows:
        inside = np.flatnonzero((scores >= a) & (scores <= b))[:count]
        found.append(list(zip(ids[inside].tolist(), scores[inside].tolist())))
    return found


def _block(row) -> Block:
    return Block(row.ids, row.labels, np.frombuffer(row.dims).reshape(-1, len(row.ids)))


def _anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            block, at = _block(row), np.flatnonzero(row.is_anchor)
            yield pd.DataFrame({"anchor_id": block.ids[at], "label": block.labels[at], "vector": list(block.dims.T[at])})


def _joined(blocks: list[Block]) -> Block:
    """The rows of several blocks as one; vectors shorter than the longest end in zeros."""
    dims = np.zeros((max(len(b.dims) for b in blocks), sum(len(b.ids) for b in blocks)))
    at = 0
    for block in blocks:
        dims[:len(block.dims), at:at + len(block.ids)] = block.dims
        at += len(block.ids)
    return Block(np.concatenate([b.ids for b in blocks]), np.concatenate([b.labels for b in blocks]), dims)


def _scanned(blocks: DataFrame, anchors: DataFrame, of: Callable[[Block, dict], list[tuple]], schema: str) -> DataFrame:
    """What ``of`` finds in every tile of blocks for every anchor.

    Anchors are the stated queries. A tile's blocks reach a task first and stay
    there, and the anchors pass by in groups. So a block is shuffled once, an
    anchor once for each tile, and nothing is broadcast.
    """
    last, = blocks.agg(F.coalesce(F.max("block"), F.lit(0))).first()
    count, = anchors.agg(F.count(F.lit(1))).first()
    tiles = -(-(last + 1) // min(TILE_BLOCKS, 1 + last // TILES))
    groups = anchors.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(count // ANCHORS + 1)).alias("group")).agg(
        F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    passing = groups.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("tile"), "anchors")
    staying = blocks.select((F.col("block") % tiles).alias("tile"), "ids", "labels", "dims")
    names = [column.split()[0] for column in schema.split(", ")]

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held = None, []
        for frame in frames:
            for row in frame.itertuples():
                if row.tile != number:
                    number, held = row.tile, []
                if row.anchors is None:
                    held.append(_block(row))
                elif held:
                    held = [_joined(held)] if len(held) > 1 else held
                    yield pd.DataFrame([found for anchor in row.anchors for found in of(held[0], anchor)], columns=names)

    return staying.unionByName(passing, allowMissingColumns=True).repartition(tiles, "tile").sortWithinPartitions(
        "tile", F.col("anchors").isNotNull()).mapInPandas(scan, schema)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that score almost as high.

    anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. ``anchor`` says which rows are anchors. A score is the inner
    product of two vectors whose components were multiplied by ``scale`` and
    rounded down; higher scores come first, and smaller ids among equal ones. An
    anchor's positives are the best other rows of its label. Negatives score
    between ``percent`` of the positive's score, both ends included; there are
    none where that score is negative.

    Rows with a null id or label, without a vector, or with a null or infinite
    component take no part. Of rows with one id, the one with the smallest label
    and vector counts. A shorter vector ends in zeros. Ids and labels are whole
    numbers, and scores are exact below 2 ** 53. Work grows with anchors times
    rows. An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    blocks = vector_blocks(vectors, scale, anchor, id_col, vector_col, label_col)
    anchors = stored(blocks.mapInPandas(_anchors, "anchor_id long, label long, vector array<double>"), "anchors")

    def near(block: Block, of: dict) -> list[tuple]:
        return [(of["anchor_id"], *found) for found in positives_in(block, of["anchor_id"], of["label"], of["vector"], positives)]

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = _scanned(blocks, anchors, near, "anchor_id long, id long, score long").withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= positives)
    chosen = chosen.groupBy("anchor_id").agg(F.collect_list("id").alias("ids"), F.collect_list("score").alias("scores"))
    anchors = stored(anchors.join(chosen, "anchor_id"), "positives")
    low, high = percent

    def hard(block: Block, of: dict) -> list[tuple]:
        windows = [(-(-low * int(score) // 100), high * int(score) // 100) for score in of["scores"]]
        found = negatives_in(block, of["label"], of["vector"], windows, negatives)
        return [(of["anchor_id"], positive, score, *row) for positive, score, rows in zip(of["ids"], of["scores"], found) for row in rows]

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return _scanned(blocks, anchors, hard, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
