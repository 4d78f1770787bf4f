"""Tables that are replaced as a whole, without a moment in which readers find less than a whole version.

A new version is written to a folder of its own. An entry in ``finished`` then
puts it in place of the one before. A write that fails leaves no entry, so
readers keep what they had. Entries are numbered, and a number is taken once:
a job that changes the version it has read is told if another job was faster,
instead of hiding the other's rows. Folders of earlier versions stay until
whoever runs the storage removes them.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = "folder STRING, name STRING"


class Version(NamedTuple):
    number: int
    folder: str


def new_folder(root: str) -> str:
    """A folder below ``root`` for a version that no reader sees yet."""
    return f"{root.rstrip('/')}/version-{time.time_ns():020d}"


def finished(spark: SparkSession, root: str) -> DataFrame:
    """Every finished version below ``root``: number, folder, name; no rows if there is none."""
    try:
        return spark.read.schema(f"number BIGINT, {ENTRY}").parquet(f"{root.rstrip('/')}/finished").select("number", "folder", "name")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"number BIGINT, {ENTRY}")


def newest(spark: SparkSession, root: str) -> Version | None:
    """The last finished version below ``root``."""
    last, = finished(spark, root).agg(F.max(F.struct("number", "folder"))).first()
    return last and Version(last["number"], f"{root.rstrip('/')}/{last['folder']}")


def finish(spark: SparkSession, root: str, folder: str, after: int | None = None, name: str = "") -> None:
    """Put a written ``folder`` in place of the version before.

    ``after`` is the number of the version that the new one was made from (-1
    for none): if another has been finished since, this fails. Without it, the new
    one doesn't depend on earlier ones and becomes the newest in any case.
    ``name`` may say what was written, to recognise it in ``finished``.
    """
    root = root.rstrip("/")
    last = newest(spark, root) if after is None else None
    number = (last.number if last else -1 if after is None else after) + 1
    entry = spark.createDataFrame([(folder.rsplit("/", 1)[1], name)], ENTRY).coalesce(1)
    while True:
        try:
            return entry.write.mode("error").parquet(f"{root}/finished/number={number}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            if after is not None:
                raise RuntimeError(f"{root} was changed by another job since version {after}; run this one again") from error
            number += 1


def write_version(df: DataFrame, root: str, after: int | None = None) -> None:
    """Write ``df`` as the newest version of the table below ``root``; see ``finish`` for ``after``."""
    folder = new_folder(root)
    df.write.parquet(folder)
    finish(df.sparkSession, root, folder, after)


def read_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the table below ``root``."""
    last = newest(spark, root)
    if last is None:
        raise FileNotFoundError(f"no finished version below {root}")
    return spark.read.parquet(last.folder)


def read_loads(spark: SparkSession, root: str, part: str = "") -> DataFrame:
    """All finished folders below ``root`` together, for a table to which every load adds rows; ``part`` is a folder in each."""
    return spark.read.parquet(*[f"{root.rstrip('/')}/{entry.folder}/{part}" for entry in finished(spark, root).collect()])
