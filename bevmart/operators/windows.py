"""Ranking, shares, period changes, top-k and running totals.

These run on aggregated rows. ``running_totals`` is the one that may see a
large input (one row per customer), so it never uses a window without a
partition: it numbers rows inside the partitions of a distributed sort and
adds per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.runtime import cut_lineage


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Rank rows within ``by`` groups; ties share a rank and the next skips."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(out, F.rank().over(w).cast("int"))


def share_of_total(df: DataFrame, by: Sequence[str], measure: str, out: str) -> DataFrame:
    """``measure`` over the sum of ``measure`` in its ``by`` group, as a double;
    NULL when that sum is 0."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    total = F.sum(measure).over(w)
    return df.withColumn(out, F.try_divide(F.col(measure).cast("double"), total.cast("double")))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), F.when(d != 0, d.cast("double")))


def period_change(df: DataFrame, by: Sequence[str], period: str, measure: str,
                  previous_out: str, change_out: str) -> DataFrame:
    """Previous period's value and the relative change ``m / prev - 1``.

    The series must be gap-free within each group so that the previous row
    is the previous period.
    """
    w = Window.partitionBy(*by).orderBy(period) if by else Window.orderBy(period)
    prev = F.lag(measure).over(w)
    return df.withColumn(previous_out, prev).withColumn(change_out, ratio(measure, previous_out) - 1)


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (), position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` (per ``by`` group when given), numbered from 1.

    ``order`` must end with a unique tiebreak so the result is fixed.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= k)
    top = df.orderBy(*order).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.withColumn(position, F.row_number().over(w).cast("int"))


def running_totals(df: DataFrame, order: Sequence[Column], measure: str,
                   position: str = "position", cumulative: str = "cumulative",
                   totals: tuple[str, str] | None = None) -> DataFrame:
    """Global position (1..n) and running sum of ``measure`` in ``order``.

    ``order`` must be a total order (end with a unique key). The rows are
    range-partitioned by a distributed sort and the result is checkpointed,
    so the partition of every row is fixed. Each partition then numbers its
    own rows; the count and sum of all earlier partitions (one small row per
    partition, broadcast) are added as offsets. No step sees more than one
    partition of rows. ``totals``, when given, names two more columns: the
    row count and the sum of ``measure`` over all rows, carried on every row
    by the same offsets table.
    """
    part = "__part"
    sorted_rows = cut_lineage(df.orderBy(*order).withColumn(part, F.spark_partition_id()))
    local_w = Window.partitionBy(part).orderBy(*order)
    local = sorted_rows.withColumn("__lpos", F.row_number().over(local_w)).withColumn(
        "__lsum", F.sum(measure).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sums = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("__n"), F.sum(measure).alias("__s"))
    # One row per partition: these windows see only as many rows as there are partitions.
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = sums.select(
        part,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__pos0"),
        F.sum("__s").over(before).alias("__sum0"),
        F.sum("__n").over(everything).alias("__n_all"),
        F.sum("__s").over(everything).alias("__s_all"),
    )
    out = local.join(F.broadcast(offsets), part)
    zero = F.lit(0).cast(df.schema[measure].dataType)
    extra = []
    if totals:
        extra = [F.col("__n_all").cast("bigint").alias(totals[0]),
                 F.col("__s_all").cast(df.schema[measure].dataType).alias(totals[1])]
    return out.select(
        *[c for c in df.columns],
        (F.col("__pos0") + F.col("__lpos")).cast("bigint").alias(position),
        (F.coalesce(F.col("__sum0"), zero) + F.col("__lsum")).cast(df.schema[measure].dataType).alias(cumulative),
        *extra,
    )
