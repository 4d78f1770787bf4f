"""Session-level helpers: where jobs may write, and how small tables are joined.

Jobs never invent a storage location of their own. Lineage cuts and job
outputs go under the folder the cluster names in ``spark.checkpoint.dir``;
only a local session without that setting (tests, a laptop) gets a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the running SparkContext or from ``spark.checkpoint.dir``. When
    neither is set and the master is local, a fresh temporary folder is
    registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bevmart-checkpoint-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and return it.

    Used where a plan must be evaluated exactly once (for example a
    partition-dependent numbering) or where a long lineage would make recovery
    from a lost executor expensive.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest dimension (in rows) joined by broadcast. Only the few columns a
# join needs are shipped (tens of bytes a row), so this bounds a broadcast to
# tens of megabytes; bigger dimensions are joined by a shuffle join, where
# adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize a dimension once and broadcast it only if its row count,
    measured on the materialized rows, is at most ``max_rows``.

    The dimension is checkpointed into the shared folder, so it is computed
    once per job whichever join is chosen, and the count is exact rather
    than a planner estimate. ``max_rows`` defaults to ``BROADCAST_MAX_ROWS``.
    """
    return broadcast_stored(cut_lineage(df), max_rows)


def broadcast_stored(table: DataFrame, max_rows: int | None = None) -> DataFrame:
    """The same choice for a dimension that is stored already, and so is cheap to count."""
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return F.broadcast(table) if table.count() <= limit else table


# Files that a task keeps open at a time when it writes a partitioned table.
OPEN_FILES = 32


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Let writes in this block keep a file open for every partition that a task holds.

    Spark otherwise sorts all rows of a task by partition first, in memory that
    grows with the task. A task with more than ``OPEN_FILES`` partitions still sorts
    the rows left when it meets the next one.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(OPEN_FILES, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# Inputs of fewer splits than this are small enough to shuffle whole (a split is 128 MB by default).
SPREAD_BELOW = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread a small, CPU-heavy input over all cores.

    A small source file is a single split, so a costly per-row step (parsing
    documents) would run in one task. When the input has fewer partitions
    than ``SPREAD_BELOW``, and than the cluster has cores, rows are dealt
    round-robin. Anything larger passes through unchanged, however many cores
    there are, as do streams, whose parallelism comes from the files taken per
    trigger.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SPREAD_BELOW):
        return df.repartition(cores)
    return df


def reference_table(df: DataFrame) -> DataFrame:
    """Mark a fixed-size reference table (catalogue, price list, geography,
    calendar-sized dimensions) for a broadcast join.

    Only tables whose size does not grow with the sales volume go through
    here; everything else is left to the planner, which broadcasts a side
    only when its measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise uses a
    shuffle join with skew splitting.
    """
    return F.broadcast(df)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in a local session's Python workers.

    Operators that run Python on executors (workbook decoding, per-series
    model fits) pickle references to this package's functions. On a cluster
    the package is part of the deployment (``--py-files`` or an installed
    wheel). In a local session started from another folder the workers may
    not find it, so the package is zipped once per application into the
    checkpoint folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = fresh_folder(spark, "pyfiles")
    local_dir = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(local_dir, exist_ok=True)
    archive = os.path.join(local_dir, "bevmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
