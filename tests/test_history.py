"""Customers over time and corrections of stored sales, over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bevmart.plans import history
from bevmart.plans.dimensions import merge_customers, stored_customers
from bevmart.plans.warehouse import write_load
from bevmart.sources.raw import raw_schema
from bevmart.versions import read_version, write_version

DOCS = ("doc_id long, received_at timestamp_ntz, customer_id long, name string, customer_type string, birth_date date, "
        "street string, city string, geo_id int")
T, D = dt.datetime, dt.date


def _docs(spark, rows):
    """Documents from (doc_id, received_at, customer_id, type, birth_date, geo_id)."""
    return spark.createDataFrame([(d, at, c, f"name {d}", t, b, None, None, g) for d, at, c, t, b, g in rows], DOCS)


def _geo(spark):
    return spark.createDataFrame([(1, "Ohio", "Midwest"), (2, " Texas\t", "South")], raw_schema("geo_areas"))


def test_periods_start_when_type_or_region_changes(spark):
    docs = _docs(spark, [
        (1, T(2008, 1, 1, 9), 7, "R", None, 1),
        (2, T(2008, 1, 1, 8), 7, "W", None, 2),  # loses to the later document of its day
        (3, T(2008, 2, 1), 7, "R", D(1980, 1, 1), 1),  # only another field changes
        (4, T(2008, 3, 1), 7, None, None, None),
        (5, T(2008, 4, 1), 7, None, None, None),
        (6, T(2008, 5, 1), 7, "R", None, 2),
    ])
    periods = history.customer_history(docs, _geo(spark))
    found = [tuple(r)[1:5] + (r.region,) for r in periods.orderBy("valid_from").collect()]
    assert found == [(D(2008, 1, 1), D(2008, 3, 1), True, "R", "Midwest"), (D(2008, 3, 1), D(2008, 5, 1), False, None, None),
                     (D(2008, 5, 1), None, False, "R", "South")]

    sales = spark.createDataFrame(
        [(2007, D(2007, 6, 1), 7, "South", "R", Decimal(1)), (2008, D(2008, 3, 1), 7, "South", "R", Decimal(2)),
         (2008, D(2008, 5, 1), 7, "South", "R", None), (2008, D(2008, 5, 1), -1, "Unknown", "Unknown", Decimal(4)),
         (None, None, 7, "South", "R", Decimal(99))],
        "year int, sale_date date, customer_key long, region string, customer_type string, amount decimal(18,2)")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in history.sales_by_region_as_sold(sales, periods).collect()}
    assert found == {
        (2007, "Midwest", "R"): (1, 1, 0, 0), (2007, "South", "R"): (0, 0, 1, 1),
        (2008, "Unknown", "Unknown"): (2, 6, 1, 4), (2008, "South", "R"): (1, 0, 2, 2)}


def test_merging_documents_in_any_order_gives_the_newest(spark):
    rows = [(1, T(2008, 1, 1), 7, "R", None, 1), (2, T(2008, 1, 1), 7, "W", None, None), (3, T(2007, 1, 1), 7, "R", None, 2),
            (4, T(2009, 1, 1), 8, None, None, 2)]
    geo, whole = _geo(spark), None
    for row in rows:
        docs = _docs(spark, [row])
        whole = stored_customers(docs, geo) if whole is None else merge_customers(whole, docs, geo)
    assert sorted(whole.collect()) == sorted(stored_customers(_docs(spark, rows), geo).collect())
    assert {r.customer_key: (r.customer_type, r.state) for r in whole.collect()} == {
        -1: ("Unknown", "Unknown"), 7: ("W", None), 8: (None, "Texas")}


def test_late_documents_correct_the_stored_fact(spark, scratch):
    geo, dim, fact = _geo(spark), f"{scratch}/dim", f"{scratch}/fact"
    write_version(stored_customers(_docs(spark, [(1, T(2007, 1, 1), 7, "R", D(1980, 1, 1), 1)]), geo), dim)
    lines = [(1, D(2008, 6, 1), 2008, 7, 7, 28, "20-39", 5), (2, D(2008, 6, 1), 2008, -1, 8, None, "Unknown", 3),
             (2, D(2008, 6, 1), 2008, -1, 8, None, "Unknown", 3), (3, None, None, -1, 8, None, "Unknown", None),
             (4, D(2009, 6, 1), 2009, -1, 9, None, "Unknown", 1), (5, D(2009, 6, 1), 2009, -1, None, None, "Unknown", 1)]
    rows = spark.createDataFrame(lines, "order_id long, sale_date date, year int, customer_key long, customer_id long, "
                                        "customer_age int, age_group string, amount int")
    write_load(rows.withColumn("amount", F.col("amount").cast("decimal(18,2)")), fact, partition_by=["year"])
    late = _docs(spark, [(2, T(2009, 1, 1), 7, "R", D(1950, 1, 1), 1), (3, T(2009, 1, 1), 8, "W", D(1990, 1, 1), 1)])

    def run():
        return {r.year: tuple(r)[1:] for r in history.take_in_late_customers(spark, dim, fact, late, geo).collect()}

    assert run() == {2008: (3, 2, 1, 6), None: (1, 1, 0, 0), 2009: (2, 0, 0, 0)}
    corrected = sorted((r.order_id, r.customer_key, r.customer_age, r.age_group) for r in spark.read.parquet(fact).collect())
    assert corrected == [(1, 7, 58, "51-65"), (2, 8, 18, "0-19"), (2, 8, 18, "0-19"), (3, 8, None, "Unknown"),
                         (4, -1, None, "Unknown"), (5, -1, None, "Unknown")]
    assert run() == {2008: (3, 0, 0, 0), None: (1, 0, 0, 0), 2009: (2, 0, 0, 0)}
    assert read_version(spark, dim).count() == 3
