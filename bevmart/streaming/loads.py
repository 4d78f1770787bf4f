"""Continuous loads with Structured Streaming.

Every job reads a landing folder as a file stream, so each file is taken
once and progress survives stops: the source log and the sink's commit log
live in the job's checkpoint folder, and a restarted query resumes from
them. Every sink is a ``foreachBatch`` writer that is idempotent per batch id:
a batch replayed after a failure replaces what it wrote before. Facts and
quarantines may hold rows of other loads already; those stay.

The dimensions a stream needs (customers, employees, products, prices) are
static DataFrames joined to each micro-batch; they are evaluated again for
every batch, so pass stored or materialized tables (the written dimension
tables, or ``Warehouse.customers_for_join``), never a plan that re-parses the
raw feeds.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bevmart.operators.asof import price_asof
from bevmart.operators.keys import lookup_key
from bevmart.plans.dimensions import merge_customers, stored_customers
from bevmart.plans.facts import (
    FACT_STOCK_COLUMNS,
    current_lines,
    fact_stock,
    line_amount,
    resolve_sale_lines,
    stored_sales,
)
from bevmart.plans.warehouse import write_load
from bevmart.runtime import reference_table
from bevmart.sources.customer_xml import broken_docs, classify_customer_docs, valid_docs
from bevmart.sources.raw import raw_schema
from bevmart.sources.stock_text import classify_stock_lines, lines_of_files
from bevmart.versions import newest, write_version


def _run(writer, path: str | None, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _load_name(checkpoint: str, batch_id: int) -> str:
    return f"stream-{zlib.crc32(checkpoint.encode()):08x}-{batch_id:012d}"


def _append(rows: DataFrame, path: str, checkpoint: str, available_now: bool, partition_by: list[str] | None = None) -> StreamingQuery:
    """Add streamed rows to a table, each batch as a load of its own, named after the stream and the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_load(batch, path, _load_name(checkpoint, batch_id), partition_by or [])

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, None, available_now)


def read_landing(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table landing as Parquet files, at any depth under ``landing``,
    as a stream in file arrival order."""
    reader = spark.readStream.schema(raw_schema(table)).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


# --- bill lines into the sales fact ---------------------------------------------------------

def ingest_current_bills(
    bills: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products_flat: DataFrame,
    intervals: DataFrame,
    fact_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Convert streamed bill lines exactly as the batch load does and append
    them to the sales fact (partitioned by year).

    Rows that the fact holds already stay. After any number of restarts every
    streamed line is in the fact once, repeats kept and late lines included.
    """
    rows = resolve_sale_lines(current_lines(bills), customers, employees, products_flat, intervals)
    return _append(stored_sales(rows), fact_path, checkpoint, available_now, ["year"])


def daily_sales_stream(bills: DataFrame, products: DataFrame, intervals: DataFrame) -> DataFrame:
    """Running totals per bill date: lines, units and priced amount.

    No watermark: a line counts in the day it was billed however late it
    arrives; the state holds one row per calendar day.
    """
    lines = current_lines(bills).where(F.col("sale_date").isNotNull())
    keyed = lookup_key(lines, "product_id", reference_table(products), "product_key", "product_key")
    priced = price_asof(keyed, intervals, "product_key", "sale_date", "unit_price")
    amount = line_amount("quantity", "unit_price")
    return priced.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )


def write_snapshots(totals: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a streaming aggregate as a table with versions.

    Each micro-batch writes the complete aggregate as the newest version; read
    it with ``versions.read_version``.
    """
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: write_version(batch, table_path))
    )
    return _run(writer, None, available_now)


# --- customer documents into the customer dimension -----------------------------------------

def upsert_customer_dimension(
    docs: DataFrame,
    geo_areas: DataFrame,
    dim_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge arriving customer documents into the customer dimension and set
    broken documents aside.

    The dimension is a table with versions (see ``versions``), such as a load has
    written it, or none yet. A micro-batch merges its documents into the newest
    version, whoever wrote it. The newest document of each customer wins, so a
    repeated batch changes nothing. If another job finishes a version in the
    meantime, the batch fails and its repetition starts from that one. Broken
    documents are added to the quarantine. Each document is parsed once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = classify_customer_docs(batch).persist()
        last = newest(batch.sparkSession, dim_path)
        if last is None:
            merged = stored_customers(valid_docs(judged), geo_areas)
        else:
            merged = merge_customers(batch.sparkSession.read.parquet(last.folder), valid_docs(judged), geo_areas)
        write_version(merged, dim_path, after=last.number if last else -1)
        write_load(broken_docs(judged), quarantine_path, _load_name(checkpoint, batch_id))
        judged.unpersist()

    return _run(docs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), None, available_now)


# --- stock text files into the stock fact ---------------------------------------------------

def stock_file_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of every line of each new text file under ``folder``, with its
    relative file name and line number; each file is read whole, once."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(folder, wholetext=True).select("value", F.col("_metadata.file_path").alias("file_path"))
    return lines_of_files(files, folder)


def ingest_stock_files(
    lines: DataFrame,
    products: DataFrame,
    fact_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append the valid movements of new files to the stock fact and the bad
    lines to the quarantine; rows that either holds already stay."""
    classified = classify_stock_lines(lines)
    valid = classified.where(F.col("outcome") == "valid").select("file_name", "line_no", "product_id",
                                                                 "movement_date", "quantity")
    bad = classified.where(~F.col("outcome").isin("valid", "skipped")).select(
        "file_name", "line_no", "line", F.col("outcome").alias("reason"))
    facts = fact_stock(valid, products).select(*FACT_STOCK_COLUMNS)
    checkpoint = checkpoint.rstrip("/")
    return (_append(facts, fact_path, f"{checkpoint}/fact", available_now),
            _append(bad, quarantine_path, f"{checkpoint}/quarantine", available_now))
