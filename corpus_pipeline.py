"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the session, the documents that the stage before kept, and
the folder of tables, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.llm import decontaminate, mixing, quality, simhash, tokens
from bevmart.llm.common import stored, table
from bevmart.llm.queries import END_ID, QUALITY_THRESHOLD, tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted on all labels, doesn't reject."""
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, words=4, distance=4)


def drop_benchmark_overlaps(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_benchmark(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs, weights=(1, 2, 3), max_repeats=3)


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents; returns where each lies in the stream of ids."""
    return tokens.encoded(docs, tokenizer_path(), END_ID)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_overlaps),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
