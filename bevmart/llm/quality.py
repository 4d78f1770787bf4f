"""Text quality by Naive Bayes support vectors.

A text is the set of its character n-grams, hashed to a fixed number of
features; a few more say how often a word repeats the one before. Each feature
is scaled by its log-count ratio, the log of how much more often it is found in
texts of label 1 than in those of label 0, and a linear model with hinge loss is
fitted by dual coordinate descent. A logistic curve, fitted on texts left out of
that, turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bevmart.llm.common import stored

GRAM = 4  # bytes
BUCKETS, RUNS = 1 << 18, 4
# Labelled texts that a fit reads at most; about 5 KB of the driver's memory each.
FIT_ROWS = 12_000


def features(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of the whole text, in order; none for a text shorter than an n-gram.

    The last few features say that a word repeats the one before twice or more, four times or more, and so on.
    """
    octets = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if len(octets) < GRAM:
        return np.empty(0, np.int32)
    gram = np.zeros(len(octets) - GRAM + 1, dtype=np.uint32)
    for i in range(GRAM):
        gram = gram << np.uint32(8) | octets[i:len(octets) - GRAM + 1 + i]
    buckets = np.sort((gram * np.uint32(2654435761)) >> np.uint32(32 - 18))
    buckets = buckets[np.append(True, buckets[1:] != buckets[:-1])].astype(np.int32)
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    return np.append(buckets, np.arange(BUCKETS, BUCKETS + min(RUNS, repeats.bit_length() - 1), dtype=np.int32)) if repeats > 1 else buckets


@dataclass
class Model:
    """A linear model over scaled indicators, and the curve that turns its margins into scores."""

    scale: np.ndarray  # log-count ratio of each feature
    weight: np.ndarray  # the linear model's weight times the scale
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        length = np.sqrt(np.square(self.scale[found]).sum())
        return float(self.weight[found].sum() / length + self.bias) if length else self.bias

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher for texts like those of label 1."""
        return float(1 / (1 + np.exp(-(self.slope * self.margin(features(text)) + self.offset))))


def _log_count_ratios(found: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    counts = [np.ones(BUCKETS + RUNS), np.ones(BUCKETS + RUNS)]
    for label in (0, 1):
        for one in (f for f, y in zip(found, labels) if y == label):
            counts[label][one] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def _descend(found: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Weights times scale, and bias, of the hinge-loss model: one dual variable at a time, each within 0 and ``cost``.

    Rows are scaled indicators of length 1, and a constant 1 for the bias.
    """
    order = np.random.default_rng(0)
    squares = np.square(scale)
    lengths = [float(np.sqrt(squares[f].sum())) or 1.0 for f in found]
    weight, bias, alpha = np.zeros(BUCKETS + RUNS), 0.0, np.zeros(len(found))
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(found)):
            f, length = found[i], lengths[i]
            sign = 1.0 if labels[i] else -1.0
            gradient = sign * (weight[f].sum() / length + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost)
            change = sign * (new - alpha[i])
            if change:
                weight[f] += squares[f] * (change / length)
                bias += change
                alpha[i] = new
                moved = max(moved, abs(change))
        if moved < 1e-3:
            break
    return weight, bias


def _curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of the labels over the margins, by Newton steps on smoothed labels."""
    ones = labels.sum()
    aim = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    inputs = np.stack((margins, np.ones(len(margins))))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ inputs, -30, 30)))
        slope = inputs @ (aim - p) - 1e-3 * at
        step = np.linalg.solve((inputs * (p * (1 - p))) @ inputs.T + 1e-3 * np.eye(2), slope)
        at = at + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(at[0], 0.0)), float(at[1])


def fit(texts: Iterable[str | None], labels: list[int], cost: float = 1.0, passes: int = 20) -> Model:
    """A model from labelled texts. Every fifth text is left to the curve.

    With one label only, or no texts, every score is the smoothed share of label 1.
    """
    y = np.asarray(labels, dtype=np.int64)
    if len(set(labels)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return Model(np.zeros(BUCKETS + RUNS), np.zeros(BUCKETS + RUNS), 0.0, 0.0, float(np.log(share / (1 - share))))
    # One buffer for all texts: unlike many small arrays, it goes back to the system whole after the fit.
    flat, ends = bytearray(), []
    for text in texts:
        flat += features(text).tobytes()
        ends.append(len(flat) // 4)
    found = np.split(np.frombuffer(flat, np.int32), ends[:-1])
    left = np.arange(len(y)) % 5 == 4
    if len(set(y[left])) < 2 or len(set(y[~left])) < 2:
        left = np.zeros(len(y), dtype=bool)
    rest = [f for f, out in zip(found, left) if not out]
    scale = _log_count_ratios(rest, y[~left])
    weight, bias = _descend(rest, y[~left], scale, cost, passes)
    model = Model(scale.astype(np.float32), weight.astype(np.float32), bias, 1.0, 0.0)
    curve = left if left.any() else ~left
    margins = np.array([model.margin(f) for f, use in zip(found, curve) if use])
    model.slope, model.offset = _curve(margins, y[curve])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit on the labelled documents, or on ``rows`` of them chosen by a hash of the id if there are more.

    Rows of ``labels`` without an id or a label are left out, and ids without
    a document as well.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
    # At most ``rows`` rows of two numbers, so the broadcast is bounded.
    chosen = F.broadcast(stored(chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(rows), "chosen-labels"))
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(chosen, F.col("doc_id") == F.col("labelled"))

    sample = found.select("doc_id", "label", "text").orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(rows).toArrow()
    return fit((text.as_py() for text in sample["text"]), sample["label"].to_pylist())


def quality_score(text: Column, model: Model) -> Column:
    """The score of a whole text; null and empty texts get the model's bias."""

    @pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return of(text)
