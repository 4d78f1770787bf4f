"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.runtime import fresh_folder, ship_package

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    ship_package(spark)  # the operators' Python functions are looked up in the package
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Cuts the lineage: later steps survive a lost executor without computing
    ``df`` again, and a value that depends on partitioning stays fixed.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """Write a copy of ``df`` in which each row has a number of its own, ``name``.

    Ids may be null or repeated; these numbers are neither, and every read of
    the copy gives a row the same one.
    """
    return stored(df.select("*", F.monotonically_increasing_id().alias(name)), "keyed-rows")


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place (from 0) in ``order``, without a global window.

    A range partitioning deals the rows out, each partition counts its own,
    and the partitions' offsets (one row for each partition) are broadcast.
    The order should be total; rows equal in it are numbered in any order.
    """
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.struct(*df.columns).alias("row"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"),
    )
    parts = stored(parts, "numbered")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return parts.join(F.broadcast(offsets), "part").select(
        *[F.col("row").getField(c).alias(c) for c in df.columns if c != name],
        (F.col("first") + F.col("place")).alias(name),
    )


def write_files(contents: DataFrame, folder: str, ending: bytes) -> None:
    """Write each row of ``contents``, one binary column, as a file of its own below ``folder``.

    All contents end with the same ``ending``. Spark's text writer puts the
    bytes of a row into a file as they are, and the line separator after them.
    With one row a file and ``ending`` as separator, it writes binary files to
    any file system that Spark reaches, and guards them against lost and
    repeated tasks.
    """
    column = contents.columns[0]
    body = F.substring(column, F.lit(1), F.octet_length(column) - len(ending))
    contents.select(body.cast("string")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", ending.decode("latin-1")).option("maxRecordsPerFile", 1).text(folder)
