"""Find benchmark passages in training documents, also with words exchanged.

Words are hashed, and spaced seeds hash windows of them: a mask says which
positions of a window count and which are ignored, so a window with another
word at an ignored position still has the same hash. Benchmark windows are
joined with document windows by these hashes. Around each hit both texts are
laid side by side, and the document holds the passage if enough words agree
over a long enough stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from bevmart.llm.common import stored
from bevmart.llm.words import mixed, word_hashes

# Positions of a window of words: 1 counts, 0 is ignored. With a word exchanged in every five, one of them still hits.
MASKS = ("11111", "110011", "101101", "1100011", "111000011")
# Characters of benchmark text in one pass over the documents; a larger benchmark takes several.
PASS_CHARS = 20_000_000


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of each window of words under a mask."""
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    value = np.full(count, len(mask), dtype=np.uint64)
    for at, counts in enumerate(mask):
        if counts == "1":
            value = value * np.uint64(0xD6E8FEB86659FD93) + words[at:at + count]
        else:
            value = value * np.uint64(0xA24BAED4963EE407)
    return mixed(value)


def _short_masks(span: int, share: float) -> list[str]:
    """Masks as long as a short stretch, one for each choice of words that may be exchanged in it."""
    exchanged = sum(span - n >= share * span for n in range(1, span))
    return ["".join("0" if at in free else "1" for at in range(span)) for free in combinations(range(span), exchanged)]


class Benchmark:
    """Benchmark texts with their seeds, ready to be looked up.

    Where a stretch that must agree is no longer than the shortest of
    ``MASKS``, masks of its own length are used.
    """

    def __init__(self, items: list[tuple[int, str | None]], min_words: int, share: float):
        words = [word_hashes(text) for _, text in items]
        spans = [min(min_words, len(w)) for w in words]
        least = min(map(len, MASKS))
        masks = [(mask, None) for mask in MASKS] + [
            (mask, span) for span in sorted(set(spans)) if 0 < span <= least for mask in _short_masks(span, share)]
        self.ids = [name for name, _ in items]
        self.words = np.concatenate([np.empty(0, np.uint64), *words])
        self.firsts = np.cumsum([0, *map(len, words)])
        self.tables = []
        for mask, only in masks:
            fits = [span == only if only else span > least for span in spans]
            found = [seeds(w if fit else w[:0], mask) for w, fit in zip(words, fits)]
            value = np.concatenate([np.empty(0, np.uint64), *found])
            at = np.concatenate([np.empty(0, np.int64), *(np.arange(len(f)) + first for f, first in zip(found, self.firsts))])
            order = np.argsort(value, kind="stable")
            value, at = value[order], at[order]
            # A small table of the hashes' top bits tells most windows of a text apart from all seeds at once.
            known = np.zeros(1 << 20, dtype=bool)
            known[value >> np.uint64(44)] = True
            self.tables.append((mask, value, at, known))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct pairs (item, shift): the item's first word would stand at word ``shift`` of the text."""
        pairs = []
        for mask, value, at, known in self.tables:
            own = seeds(words, mask)
            place = np.flatnonzero(known[own >> np.uint64(44)])
            low, high = (np.searchsorted(value, own[place], side=s) for s in ("left", "right"))
            times = high - low
            place, low, times = place[times > 0], low[times > 0], times[times > 0]
            seed = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))
            word = at[seed]
            item = np.searchsorted(self.firsts, word, side="right") - 1
            pairs.append(np.stack((item, np.repeat(place, times) - (word - self.firsts[item])), axis=1))
        return np.unique(np.concatenate(pairs), axis=0)

    def overlaps(self, text: str | None, min_words: int, share: float) -> list[tuple[int, int, int]]:
        """Items that the text holds: id, words that agree in the best stretch, and its first word in the text."""
        words = word_hashes(text)
        best: dict[int, tuple[int, int]] = {}
        for item, shift in self.hits(words).tolist():
            own = self.words[self.firsts[item]:self.firsts[item + 1]]
            first, last = max(0, -shift), min(len(own), len(words) - shift)
            span = min(min_words, len(own))
            if last - first < span:
                continue
            equal = np.concatenate(([0], np.cumsum(own[first:last] == words[first + shift:last + shift])))
            agree = equal[span:] - equal[:-span]
            at = int(agree.argmax())
            if agree[at] >= share * span and int(equal[-1]) > best.get(item, (0, 0))[0]:
                best[item] = int(equal[-1]), first + shift + at
        return [(self.ids[item], *found) for item, found in sorted(best.items())]


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, share: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id, matched_words, at_word.

    A document holds an item if, in a stretch of ``min_words`` words (or the
    whole item, if it is shorter), the share ``share`` of words or more stand
    in the same places. Letter case and punctuation don't count.
    ``matched_words`` are all words that agree with the item where it lies.
    In scripts without blanks between words, each character counts as a word.
    Null and empty texts match nothing. Repeated items and documents give repeated rows; null ids
    come back as null. Other columns are not read; an empty table on either
    side gives an empty result. A benchmark of more than ``PASS_CHARS``
    characters is looked up in blocks, each in a pass over the documents.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for items in _blocks(benchmark, item_col, item_text_col):
        part = rows.mapInPandas(_finder(items, docs, min_words, share),
                                "doc_id string, item_id string, matched_words int, at_word int")
        found = part if found is None else found.union(part)
    return found.withColumns({"doc_id": F.col("doc_id").cast(docs.schema[id_col].dataType),
                              "item_id": F.col("item_id").cast(benchmark.schema[item_col].dataType)})


def _blocks(benchmark: DataFrame, item_col: str, item_text_col: str) -> Iterator[list]:
    """The benchmark's items, id and text, in blocks of about ``PASS_CHARS`` characters; at least one block."""
    items = stored(benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where(
        F.length("text") > 0), "benchmark")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // PASS_CHARS + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield own.select(F.col("item_id").cast("string"), "text").collect()


def _finder(items: list, docs: DataFrame, min_words: int, share: float):
    """A function for ``mapInPandas`` that looks for these items; they are broadcast, a block at a time."""
    shared = docs.sparkSession.sparkContext.broadcast([(row[0], row[1]) for row in items])

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Benchmark(shared.value, min_words, share)
        for frame in frames:
            rows = [(doc_id, *found) for doc_id, text in zip(frame["doc_id"], frame["text"])
                    for found in known.overlaps(text, min_words, share)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "matched_words", "at_word"])

    return of


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, share: float = 0.8,
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, as ``contaminated`` finds them; each row is judged by its own text."""
    for items in _blocks(benchmark, item_col, item_text_col):
        docs = docs.where(~_holds(items, docs, min_words, share)(F.col(text_col)))
    return docs


def _holds(items: list, docs: DataFrame, min_words: int, share: float):
    """A function of a text column: whether the text holds one of these items."""
    shared = docs.sparkSession.sparkContext.broadcast([(row[0], row[1]) for row in items])

    @pandas_udf("boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Benchmark(shared.value, min_words, share)
        for texts in batches:
            yield pd.Series([bool(known.overlaps(text, min_words, share)) for text in texts], dtype=bool)

    return of
