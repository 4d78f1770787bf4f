"""Gap-free monthly series.

A series is one row per group with an array of months and an array of values,
a month without data counting as 0. Rows are aggregated to (group, month)
first, so what is collected per group is bounded by the number of months in
the window, never by the number of sales.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_sequence(start: str | dt.date, end: str | dt.date) -> Column:
    """First days of every month from ``start`` to ``end``, inclusive."""
    return F.sequence(
        F.trunc(F.lit(str(start)).cast("date"), "month"),
        F.trunc(F.lit(str(end)).cast("date"), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )


def month_spine(df_or_spark, start: str, end: str, name: str = "month") -> DataFrame:
    """One row per month from ``start`` to ``end``."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return spark.range(1).select(F.explode(month_sequence(start, end)).alias(name))


def monthly_series(
    monthly: DataFrame,
    keys: Sequence[str],
    month: str,
    value: str,
    start: str,
    end: str,
) -> DataFrame:
    """Gap-free series per ``keys`` group from (keys, month, value) rows.

    Returns ``keys, months, values``; ``values[i]`` is the sum of ``value`` in
    ``months[i]``, 0 where there is none. Months outside the window add
    nothing, but a group whose dated rows all lie outside still gets its series
    of zeros. Rows without a month are ignored.
    """
    lo = F.trunc(F.lit(start).cast("date"), "month")
    hi = F.trunc(F.lit(end).cast("date"), "month")
    inside = (F.col(month) >= lo) & (F.col(month) <= hi)
    per_month = (
        monthly.where(F.col(month).isNotNull())
        .select(*keys, F.when(inside, F.col(month)).alias(month), value)
        .groupBy(*keys, month)
        .agg(F.sum(value).alias("__v"))
    )
    grouped = per_month.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(F.col(month).isNotNull(), F.struct(F.col(month), F.col("__v"))))).alias("__m")
    )
    months = month_sequence(start, end)
    zero = F.lit(0).cast(monthly.schema[value].dataType)
    return grouped.select(
        *keys,
        months.alias("months"),
        F.transform(months, lambda m: F.coalesce(F.try_element_at(F.col("__m"), m), zero)).alias("values"),
    )


def explode_series(series: DataFrame, keys: Sequence[str], month: str = "month", value: str = "value") -> DataFrame:
    """Back to one row per group and month."""
    return series.select(
        *keys, F.explode(F.arrays_zip(F.col("months").alias(month), F.col("values").alias(value))).alias("__z")
    ).select(*keys, F.col("__z")[month].alias(month), F.col("__z")[value].alias(value))
