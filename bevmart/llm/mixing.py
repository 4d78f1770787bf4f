"""Mix the sources of a corpus to target weights by systematic sampling.

Each document of a source is expected target / size times in the mix. The
expected copies are summed along the source, one random offset is added, and
a document is emitted once for each whole number that its part of the sum
crosses. Documents stand in order of size, so every stretch of similar sizes
is sampled at the same rate and the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.llm.common import numbered, stored, with_row_keys
from bevmart.runtime import broadcast_if_small


def word_count(text: Column) -> Column:
    """Runs of characters other than white space (blank, tab to carriage return); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Share all words by weight; what a source can't take goes to the others by weight.

    Every source gets level * weight or its limit, whichever is less. The
    level starts at the plain share and rises until the limits hold; each
    step reads three sums over the sources.
    """
    limit = F.col("source_size") * max_repeats
    words, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full_before = (words or 0) / (weights or 1), -1
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        n, at_limit, open_weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == full_before or not open_weight:
            break
        level, full_before = (words - (at_limit or 0)) / open_weight, n
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(float(level)) * F.col("weight")))


def plan_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document is in the mix: doc_id, source, size, source_size, target, copies.

    Sizes are word counts. Sources by code point, null last, take ``weights``
    in turn; together their targets equal the size of the corpus, and no
    target exceeds ``max_repeats`` times its source. No document gets more
    copies than ``max_repeats``, and the copies of a source's documents differ
    by one at most. Documents are ordered by source, size and id, so
    reruns agree. A null text has size 0; repeated rows are drawn one by one;
    columns other than the three named are not read; an empty table gives an
    empty plan.
    """
    return _drawn(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
    ), (), weights, max_repeats, seed)


def _drawn(rows: DataFrame, ties: Sequence[str], weights: Sequence[int], max_repeats: int, seed: int) -> DataFrame:
    """The plan for rows of doc_id, source and size; the columns ``ties`` order rows that are equal in these, and stay."""
    small = stored(rows, "mix-sizes")
    sources = small.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = numbered(sources, [F.col("source").asc_nulls_last()], "place")
    sources = stored(sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))), "sources")
    sources = _targets(sources, max_repeats)

    order = [F.col("source").asc_nulls_last(), F.col("size").asc(), F.col("doc_id").asc_nulls_last(), *map(F.col, ties)]
    rows = numbered(small, order, "row_number")
    first = rows.groupBy("source").agg(F.min("row_number").alias("first"))
    sources = broadcast_if_small(sources.alias("s").join(first.alias("f"), F.col("s.source").eqNullSafe(F.col("f.source"))).select(
        F.col("s.source").alias("of"), "source_size", "target", "first"))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    whole, part = F.floor(rate), rate - F.floor(rate)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.col("row_number") - F.col("first")
    crossed = F.floor((place + 1) * part + offset) - F.floor(place * part + offset)
    return rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", *ties, "source_size", "target", (whole + crossed).alias("copies"))


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it was drawn by the rules of ``plan_mix``, with its own columns only.

    Rows are told apart by keys of their own, so those that share an id or
    have none are drawn one by one. Of the same size and id, they are drawn in
    the order of their texts' hashes, so reruns agree.
    """
    rows = with_row_keys(docs, "key of a row")
    plan = _drawn(rows.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(text_col).alias("text_hash"), F.col("key of a row").alias("key"),
    ), ("text_hash", "key"), weights, max_repeats, seed)
    copies = plan.where("copies > 0").select(F.col("key").alias("key of a drawn row"), F.col("copies").cast("int").alias("copies of a row"))
    drawn = rows.join(copies, F.col("key of a row") == F.col("key of a drawn row"))
    return drawn.withColumn("copy of a row", F.explode(F.array_repeat(F.lit(0), F.col("copies of a row")))).drop(
        "key of a row", "key of a drawn row", "copies of a row", "copy of a row")
