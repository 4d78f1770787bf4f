"""Point-in-time prices: a backward as-of join written as an interval join.

Each product's cleaned price history becomes validity intervals
``[valid_from, valid_to)``. The first interval is open to the past, so a sale
older than every price takes the oldest price without a second lookup. The
join keeps the product equality, so Spark runs it as a hash join on the
product with a range check, never as a nested loop.

With long histories, each sale would be checked against thousands of prices of
its product. Then time is cut into buckets as well: every bucket holds the
prices that change in it and the one carried over from before, and a sale
meets only these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def price_intervals(prices: DataFrame) -> DataFrame:
    """Cleaned price history as validity intervals.

    NULL prices are dropped; on one product and start date the highest price
    wins (identical rows count once). ``valid_to`` is the next start date of
    the product, exclusive, NULL for the last; ``is_first`` marks the
    earliest row, which also prices older sales.
    """
    cleaned = (
        prices.where(F.col("price").isNotNull())
        .groupBy("product_id", "valid_from")
        .agg(F.max("price").alias("price"))
    )
    by_product = Window.partitionBy("product_id").orderBy("valid_from")
    return cleaned.select(
        "product_id",
        "valid_from",
        F.lead("valid_from").over(by_product).alias("valid_to"),
        F.col("price").cast("decimal(18,2)").alias("price"),
        (F.row_number().over(by_product) == 1).alias("is_first"),
    )


def price_asof(sales: DataFrame, intervals: DataFrame, product: str, on: str,
               price_col: str = "unit_price", fallback_col: str | None = None, bucket_days: int | None = None) -> DataFrame:
    """Attach the price in force on each sale's date; every sale row is kept.

    A sale takes the interval holding its date, or the first interval when it
    precedes every price. No date or no price history gives NULL.
    ``fallback_col``, when given, flags rows priced by that oldest-price rule.
    There is no broadcast hint: Spark broadcasts ``intervals`` while they are
    under its size threshold, as price lists are, and shuffles beyond it.

    ``bucket_days`` is for histories with many prices for each product: sales
    and prices then meet by product and stretch of so many days. The result is
    the same. A product with most of the sales is dealt out over as many tasks
    as there are stretches; it costs one more row for each product and stretch.
    """
    iv = intervals.select(
        F.col("product_id").alias("__p"),
        F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to"),
        F.col("is_first").alias("__first"),
        F.col("price").alias(price_col),
    )
    d = F.col(on)
    same = F.col(product) == F.col("__p")
    if bucket_days:
        first, last = intervals.agg(F.min(_bucket("valid_from", bucket_days)), F.max(_bucket("valid_from", bucket_days))).first()
        first, last = F.lit(first).cast("int"), F.lit(last).cast("int")
        # Before the first price and after the last nothing changes, so the outer buckets take all sales beyond them.
        opens = F.when(F.col("__first"), first).otherwise(_bucket("__from", bucket_days))
        closes = F.coalesce(_bucket("__to", bucket_days), last)
        iv = iv.withColumn("__bucket", F.explode(F.sequence(opens, closes)))
        same &= F.greatest(first, F.least(last, _bucket(on, bucket_days))) == F.col("__bucket")
    cond = (
        same
        & d.isNotNull()
        & (F.col("__first") | (d >= F.col("__from")))
        & (F.col("__to").isNull() | (d < F.col("__to")))
    )
    joined = sales.join(iv, cond, "left")
    if fallback_col:
        joined = joined.withColumn(fallback_col, F.coalesce(F.col("__first") & (d < F.col("__from")), F.lit(False)))
    return joined.drop("__p", "__from", "__to", "__first", "__bucket")


def _bucket(date: str, days: int) -> Column:
    """The number of the stretch of ``days`` days that a date lies in."""
    return F.floor(F.unix_date(F.to_date(date)) / days).cast("int")
