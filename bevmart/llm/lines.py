"""Drop lines that many documents share, against an index of all lines seen.

The index is a set of sorted runs in levels, kept in a shared folder. A run
has one row for each line key: how many documents of its batch hold the line,
and the largest id among them. A new batch adds its own run; when a level has
``fanout`` runs, they are merged into one run of the next level, so that few
runs exist at any time and each row is rewritten once for each level. The
lines of a batch then merge-anti-join the runs: lines that enough documents
hold, and a document with a larger id among them, go.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bevmart.llm.common import SPACES, stored
from bevmart.runtime import fresh_folder, ship_package
from bevmart.versions import newest, write_version


def _keys(text: str, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Number and key of each line whose key has ``min_chars`` characters or more."""
    for number, line in enumerate(text.split("\n")):
        if len(line) >= min_chars and len(line := line.strip(SPACES)) >= min_chars:
            # bytes.lower changes A-Z only
            yield number, xxhash.xxh3_128_digest(line.encode().lower())


def line_keys(docs: DataFrame, min_chars: int, batches: int,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each long line: batch, doc_id, text_hash, line (number from 0), first, key (16 bytes).

    ``first`` marks the first of equal lines within a document. Batches are
    dealt by input partition, as files arrive.
    """

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for batch, doc_id, text_hash, text in zip(frame["batch"], frame["doc_id"], frame["text_hash"], frame["text"]):
                seen = set()
                for number, key in _keys(text, min_chars):
                    rows.append((batch, doc_id, text_hash, number, key not in seen, key))
                    seen.add(key)
            yield pd.DataFrame(rows, columns=["batch", "doc_id", "text_hash", "line", "first", "key"])

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Ids travel as text: pandas would turn a column of integers with a null into floats.
    rows = docs.select((F.spark_partition_id() % batches).alias("batch"), F.col(id_col).cast("string").alias("doc_id"),
                       F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = rows.mapInPandas(of, "batch int, doc_id string, text_hash long, line int, first boolean, key binary")
    return rows.withColumn("doc_id", F.col("doc_id").cast(kind))


class LineRuns:
    """Levelled sorted runs of line keys below a folder.

    The list of runs lies there too, so batches of a later job go on with them.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.folder = folder or fresh_folder(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.last = newest(spark, f"{self.folder}/runs") if folder else None
        for level, path in spark.read.parquet(self.last.folder).orderBy("level", "path").collect() if self.last else []:
            while len(self.levels) <= level:
                self.levels.append([])
            self.levels[level].append(path)

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{time.time_ns():020d}"
        run.repartitionByRange("key").sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line_keys`` as a run, then merge levels that are full."""
        self._write(lines.where("first").groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_id")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1
        runs = [(level, path) for level, paths in enumerate(self.levels) for path in paths]
        write_version(self.spark.createDataFrame(runs, "level int, path string"), f"{self.folder}/runs", self.last.number if self.last else -1)
        self.last = newest(self.spark, f"{self.folder}/runs")

    def repeated(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """The lines that ``min_docs`` documents or more of the runs hold, one of them with a larger id."""
        # Stored first, so that the join's inputs are plain shuffles, whose crowded parts Spark can split.
        common = stored(self._merged([path for level in self.levels for path in level]).where(F.col("docs") >= min_docs), "common-lines")
        larger = (F.col("last_id") > F.col("doc_id")) | (F.col("doc_id").isNull() & F.col("last_id").isNotNull())
        return lines.join(common, "key").where(larger)


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines with the numbers ``gone``."""
    def kept(text: str | None, numbers: list[int]) -> str | None:
        if text is None:
            return None
        numbers = set(numbers)
        return "\n".join([line for number, line in enumerate(text.split("\n")) if number not in numbers])

    return pd.Series([kept(text, numbers) for text, numbers in zip(texts, gone)], dtype=object)


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, fanout: int = 2,
                      runs_folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the lines it shares: doc_id, n_lines, n_dropped, text.

    A line's key is the line without white space at its ends and with A-Z in
    lower case. Keys of ``min_chars`` characters or more that ``min_docs``
    documents or more hold lose all their lines, except in the document with
    the largest id. Other lines stay, joined by line feeds. A null or empty
    text is one empty line. Each row counts as a document, so repeated rows
    count and are kept or cut alike; a null id is smaller than any other.
    Other columns are not read; an empty table gives an empty result.

    With a ``runs_folder``, documents that earlier calls with it were given count
    too, and this call's are added to them. They must not be given again.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "line-keys")
    keys = line_keys(docs, min_chars, batches, id_col, text_col)
    keys.write.partitionBy("batch").parquet(folder)
    keys = spark.read.schema(keys.schema).parquet(folder)

    runs = LineRuns(spark, runs_folder, fanout)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch))
    gone = runs.repeated(keys, min_docs).groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("gone"))

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash")).alias("d")
    gone = gone.alias("g")
    rows = rows.join(gone, F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")) & (F.col("d.text_hash") == F.col("g.text_hash")), "left")
    cut = F.col("gone").isNotNull()  # only these texts go through Python
    return rows.select(
        "d.doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(_without_lines(F.when(cut, F.col("text")), F.col("gone")), F.col("text")).alias("text"),
    )
