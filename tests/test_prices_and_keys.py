"""Point-in-time prices and key resolution on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from bevmart.operators.asof import price_asof, price_intervals
from bevmart.operators.keys import add_unknown_member, lookup_key, require_unique

D = dt.date


def _prices(spark):
    return spark.createDataFrame(
        [
            (1, D(2006, 3, 1), Decimal("1.00")),
            (1, D(2007, 1, 1), Decimal("1.20")),
            (1, D(2007, 1, 1), Decimal("1.10")),   # two prices on one day: the higher wins
            (1, D(2008, 1, 1), None),              # a NULL price is ignored
            (3, D(2006, 1, 1), Decimal("2.00")),
            (3, D(2006, 1, 1), Decimal("2.00")),   # identical rows count once
        ],
        "product_id long, valid_from date, price decimal(18,2)",
    )


def test_price_intervals(spark):
    rows = sorted(tuple(r) for r in price_intervals(_prices(spark)).collect())
    assert rows == [
        (1, D(2006, 3, 1), D(2007, 1, 1), Decimal("1.00"), True),
        (1, D(2007, 1, 1), None, Decimal("1.20"), False),
        (3, D(2006, 1, 1), None, Decimal("2.00"), True),
    ]


def test_price_asof_edges(spark):
    sales = spark.createDataFrame(
        [
            (1, 1, D(2006, 1, 15)),   # before the first price: oldest price
            (2, 1, D(2006, 12, 31)),  # last day of an interval
            (3, 1, D(2007, 1, 1)),    # day of a change
            (4, 1, D(2009, 6, 1)),    # after the last change
            (5, 2, D(2007, 1, 1)),    # no price history
            (6, 1, None),             # no date
            (7, 1, D(2006, 3, 1)),    # first price's own day
        ],
        "line long, product long, day date",
    )
    out = price_asof(sales, price_intervals(_prices(spark)), "product", "day", "price", fallback_col="fallback")
    got = {r["line"]: (r["price"], r["fallback"]) for r in out.collect()}
    assert got == {
        1: (Decimal("1.00"), True),
        2: (Decimal("1.00"), False),
        3: (Decimal("1.20"), False),
        4: (Decimal("1.20"), False),
        5: (None, False),
        6: (None, False),
        7: (Decimal("1.00"), False),
    }
    assert out.count() == sales.count()


def test_long_price_history_of_a_dominant_product(spark):
    """Daily prices over eight years; nine of ten sales are of one product, and many tasks share them."""
    start, days = D(2002, 1, 1), 3000
    prices = spark.range(2 * days).select(
        (F.col("id") % 2 + 1).alias("product_id"), F.date_add(F.lit(start), (F.col("id") / 2).cast("int")).alias("valid_from"),
        (F.col("id") / 2).cast("int").cast("decimal(18,2)").alias("price"))
    prices = prices.where("product_id = 1 OR price % 700 = 0")  # the other one keeps its price for years
    sales = spark.range(20_000).select(
        "id", F.when(F.col("id") % 10 == 0, 2).otherwise(1).cast("long").alias("product"),
        F.date_add(F.lit(start), (F.col("id") * 7919 % (days + 200) - 100).cast("int")).alias("day"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        priced = price_asof(sales, price_intervals(prices), "product", "day", "price", fallback_col="fallback", bucket_days=30)
        rows = priced.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 20_000
    for row in rows:
        day = min(max((row.day - start).days, 0), days - 1)
        assert row.price == (day if row["product"] == 1 else day // 700 * 700)
        assert row.fallback == (row.day < start)
    shares = Counter(row.task for row in rows if row["product"] == 1)
    assert len(shares) == 8 and max(shares.values()) < 18_000 / 3


def test_lookup_key_keeps_every_line(spark):
    dim = add_unknown_member(
        spark.createDataFrame([(0, "zero"), (5, "five")], "key long, name string"), "key", {"name": "Unknown"}
    )
    fact = spark.createDataFrame([(1, 0), (2, 5), (3, 5), (3, 5), (4, None), (5, 99)], "line long, id long")
    out = lookup_key(fact, "id", dim, "key", "key", {"name": "name"})
    got = sorted((r["line"], r["key"], r["name"]) for r in out.collect())
    assert got == [(1, 0, "zero"), (2, 5, "five"), (3, 5, "five"), (3, 5, "five"), (4, -1, None), (5, -1, None)]


def test_unknown_member_row(spark):
    dim = spark.createDataFrame([(7, "a", "x")], "key long, name string, other string")
    rows = {r["key"]: tuple(r) for r in add_unknown_member(dim, "key", {"name": "Unknown"}).collect()}
    assert rows[-1] == (-1, "Unknown", None)


def test_require_unique_fails_on_conflicting_rows(spark):
    import pytest

    ok = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert require_unique(ok, "id", "test").count() == 2
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "id long, v string")
    with pytest.raises(Exception, match="conflicting rows"):
        require_unique(bad, "id", "test").select(F.col("id")).collect()
