"""The operators with production parameters, each over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.llm import decontaminate, licenses, lines, mixing, quality, sharding, simhash, tokens, warc
from bevmart.llm.common import table

# The id that closes each document in the token files.
END_ID = 2
# The least score of a document that is kept.
QUALITY_THRESHOLD = 0.3


def tokenizer_path() -> str:
    """The byte-level tokenizer's file, in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_model(spark: SparkSession, folder: str) -> quality.Model:
    """The quality model, fitted without the documents held out to test it."""
    labels = table(spark, folder, "labels").where(~held_out("doc_id"))
    return quality.fit_quality(table(spark, folder, "documents"), labels)


def held_out(id_col: str) -> Column:
    """Whether a document's label is kept back: a fifth of all ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, and whether it is good enough to keep."""
    model = quality_model(spark, folder)
    scored = table(spark, folder, "documents").select("doc_id", held_out("doc_id").alias("held_out"),
                                                      quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and where it lies."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document when sources weigh 1, 2, 3 in turn."""
    plan = mixing.plan_mix(table(spark, folder, "documents"), weights=(1, 2, 3), max_repeats=3)
    return plan.select("doc_id", "size", "source", "source_size", "target", "copies",
                       (F.col("copies") * F.col("size")).alias("taken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of each page, read back from the archives written of all pages."""
    return warc.archived(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's line counts and the checksum of what stays of it when lines of five documents or more go."""
    kept = lines.drop_common_lines(table(spark, folder, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document, over runs of four words and up to four bits apart."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences stated in each document."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the files written of all documents."""
    return tokens.encoded(table(spark, folder, "documents"), tokenizer_path(), END_ID)
