"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows get global numbers in a fixed order, and a keyed permutation of those
numbers says where each row goes: place ``p`` is slot ``p div shards`` of
shard ``p mod shards``. The permutation is a Feistel network over pairs
(a, b) with a * b just above the row count; a place outside the rows is
permuted again until it falls inside (cycle walking). Nothing has to be
looked up to find a row: its number, the row count and the seed give shard
and slot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.llm.common import numbered, stored

ROUNDS = 4
# Steps of cycle walking. Fewer than sqrt(rows) + 1 places lie outside the rows, so for up to 4,000 rows this
# always suffices; beyond, each step leaves less than one walk in 60. A walk that still isn't over raises an error.
MAX_WALK = 64


def _feistel(number: Column, a: int, b: int, seed: int) -> Column:
    left, right = F.call_function("div", number, F.lit(b)), number % b
    for i in range(ROUNDS):
        size = b if i % 2 else a
        key = F.pmod(F.xxhash64(F.lit(seed), F.lit(i), right), F.lit(size))
        left, right = right, (left + key) % size
    return left * b + right


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place from 0 to ``rows`` - 1 that row ``number`` of as many takes; a bijection for each seed."""
    a = math.isqrt(max(rows - 1, 0)) + 1
    b = max(1, -(-rows // a))
    inside = lambda place: place < rows
    first = _feistel(number, a, b, seed)
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)), first,
        lambda place, _: F.when(inside(place), place).otherwise(_feistel(place, a, b, seed)),
    )
    return F.when(inside(first), first).otherwise(
        F.when(inside(walk), walk).otherwise(F.raise_error(F.lit("cycle walking did not end"))))


def shard_documents(docs: DataFrame, shards: int, seed: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document: id, size, text_crc32, row_number, shard, slot.

    The row counts of two shards differ by one at most, whatever the texts;
    slots count from 0 without gaps. ``size`` is the text's UTF-8 bytes plus
    one, ``text_crc32`` its unsigned checksum; a null text counts as empty.
    Rows are numbered by id (nulls last), then checksum, then size, so reruns
    agree; repeated rows take neighbouring numbers and places of their own.
    Other columns are not read. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    small = stored(docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ), "shard-sizes")
    rows = small.count()
    order = [F.col("doc_id").asc_nulls_last(), F.col("text_crc32").asc(), F.col("size").asc()]
    placed = numbered(small, order, "row_number").withColumn("place", permuted(F.col("row_number"), rows, seed))
    return placed.select(
        "doc_id", "size", "text_crc32", "row_number",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.call_function("div", F.col("place"), F.lit(shards)).alias("slot"),
    )
