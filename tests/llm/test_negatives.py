"""Hard negatives against all scores, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bevmart.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def made(seed: int, count: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = [(int(i), rng.normal(0, 0.1, 12).round(2).tolist(), int(rng.integers(4))) for i in range(count)]
    same = [(10_000 + i, rows[20][1], i % 2) for i in range(60)]  # many equal vectors
    odd = [(None, rows[0][1], 1), (20_001, None, 1), (20_002, [1.0, None], 1), (20_003, [float("nan")] * 12, 1), (20_005, rows[1][1], None),
           (20_004, [float("-inf")] * 12, 1), (20_020, [0.0] * 12, 2), (20_040, [0.5, -0.5], 3), (20_060, [], 3), rows[40], rows[40]]
    return rows + same + odd


def expected(rows: list[tuple]) -> list[tuple]:
    usable = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = label, np.array([math.floor(256 * float(np.float32(x))) for x in vector] + [0] * (12 - len(vector)))
    out = []
    for anchor in usable:
        if anchor % 20:
            continue
        label, vector = usable[anchor]
        scored = sorted((-int(vector @ other), i, of) for i, (of, other) in usable.items() if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            hard = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            out += [(anchor, positive, rank, i, -score, -found) for rank, (found, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [100, 4096])
def test_equals_all_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    rows = made(1, 700)
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("block", "id", "score", "rank", "vector")})
    found = negatives.hard_negatives(vectors.repartition(3), F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows)


@pytest.mark.parametrize("tile_blocks", [1, 3])
def test_anchors_are_not_broadcast_once_for_every_block(spark, monkeypatch, tile_blocks):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(negatives, "TILES", 2)
    monkeypatch.setattr(negatives, "TILE_BLOCKS", tile_blocks)
    rows = made(2, 500)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_without_vectors(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).count() == 0


def test_most_rows_leave_before_they_are_scored_in_full():
    rng = np.random.default_rng(0)
    dims = np.floor(rng.normal(0, 30, (64, 2000)) * np.linspace(2, 0.1, 64)[:, None])
    block, left = negatives.Block(np.arange(2000), np.zeros(2000, int), dims), []

    def possible(least, most):
        left.append(len(least))
        return most >= np.sort(least)[-5]

    rows, scores = block.scan(dims[:, 7], np.arange(2000), possible)
    assert set(np.argsort(-(dims[:, 7] @ dims), kind="stable")[:5]) <= set(rows)
    assert left[2] < 1000
