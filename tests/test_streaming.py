"""Streaming loads over made-up inputs delivered in several drops, each drop
followed by a restart of the query from its checkpoint."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from bevmart.sources.raw import raw_schema
from bevmart.streaming import loads
from bevmart.versions import read_version

T = dt.datetime


def _drop(spark, rows, table, landing, name):
    """Write one arriving file of ``table`` rows into the landing folder."""
    spark.createDataFrame(rows, raw_schema(table)).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(landing, name))


def test_customer_upsert_keeps_the_newest_version(spark, scratch):
    geo = spark.createDataFrame([(1, "Ohio", "Midwest"), (2, "Texas", " South ")], raw_schema("geo_areas"))
    landing, dim, quarantine, ck = (os.path.join(scratch, n) for n in ("landing", "dim", "quarantine", "ck"))
    # Made-up documents: a newer version first, an older one arriving later,
    # a later newer one for another customer, and a broken document.
    drops = [
        [(1, T(2009, 1, 2), '<customer id="5"><name>New</name><type>R</type><address><geoId>1</geoId></address></customer>')],
        [(2, T(2009, 1, 1), '<customer id="5"><name>Old</name><type>W</type><address><geoId>2</geoId></address></customer>'),
         (3, T(2009, 1, 1), '<customer id="6"><name>Six</name><type>w</type></customer>'),
         (4, T(2009, 1, 3), '<customer id="7"><name>cut')],
        [(5, T(2009, 1, 5), '<customer id="6"><name>Six B</name><type>R</type><address><geoId>2</geoId></address></customer>')],
    ]
    for i, rows in enumerate(drops):
        _drop(spark, rows, "customer_feed", landing, f"drop{i}")
        docs = loads.read_landing(spark, landing, "customer_feed", max_files_per_trigger=1)
        loads.upsert_customer_dimension(docs, geo, dim, quarantine, ck)
    got = {r["customer_key"]: (r["name"], r["customer_type"], r["region"])
           for r in read_version(spark, dim).collect()}
    assert got == {5: ("New", "R", "Midwest"), 6: ("Six B", "R", "South"), -1: ("Unknown", "Unknown", "Unknown")}
    assert [(r["doc_id"], r["reason"]) for r in spark.read.parquet(quarantine).collect()] == [(4, "malformed")]


def test_daily_sales_count_late_lines_in_their_day(spark, scratch):
    products = spark.createDataFrame([(101, "A", 1, None, True)],
                                     "product_key long, name string, category_key int, presentation_key int, is_diet boolean")
    intervals = spark.createDataFrame([(101, dt.date(2008, 1, 1), None, Decimal("2.00"), True)],
                                      "product_id long, valid_from date, valid_to date, price decimal(18,2), is_first boolean")
    landing, table, ck = (os.path.join(scratch, n) for n in ("landing", "daily", "ck"))
    drops = [
        [(1, T(2009, 3, 1, 10), 1, 1, 101, 3, T(2009, 3, 1, 11)), (1, T(2009, 3, 1, 10), 1, 1, 101, 3, T(2009, 3, 1, 11))],
        [(2, T(2009, 3, 2, 9), 1, 1, 999, 4, T(2009, 3, 2, 9)), (3, None, 1, 1, 101, 1, T(2009, 3, 2, 9))],
        # A line of 1 March synced 30 days late.
        [(4, T(2009, 3, 1, 23), 1, 1, 101, 5, T(2009, 3, 31, 8))],
    ]
    for i, rows in enumerate(drops):
        _drop(spark, rows, "current_bills", landing, f"drop{i}")
        bills = loads.read_landing(spark, landing, "current_bills", max_files_per_trigger=1)
        loads.write_snapshots(loads.daily_sales_stream(bills, products, intervals), table, ck)
    got = {r["sale_date"]: (r["lines"], r["units"], r["amount"]) for r in read_version(spark, table).collect()}
    assert got == {dt.date(2009, 3, 1): (3, 11, Decimal("22.00")), dt.date(2009, 3, 2): (1, 4, Decimal("0.00"))}


def test_stock_files_are_taken_once(spark, scratch):
    products = spark.createDataFrame([(101, "A", 1, None, False), (-1, "Unknown", None, None, None)],
                                     "product_key long, name string, category_key int, presentation_key int, is_diet boolean")
    landing, fact, quarantine, ck = (os.path.join(scratch, n) for n in ("landing", "fact", "quarantine", "ck"))
    files = [
        ("depot00/entries_200201.txt", "product_id;movement_date;quantity\r\n101;2002-01-03;5\r\n101;2002-01-03;5"),
        ("depot01/entries_200201.txt", "product_id;movement_date;quantity\n777;2002-01-04;2\nbroken"),
    ]
    for rel, text in files:
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
        for _ in range(2):  # start twice per drop: the second run finds nothing new
            lines = loads.stock_file_lines(spark, landing)
            loads.ingest_stock_files(lines, products, fact, quarantine, ck)
    got = sorted((r["file_name"], r["line_no"], r["product_key"], r["quantity"]) for r in spark.read.parquet(fact).collect())
    assert got == [("depot00/entries_200201.txt", 2, 101, 5), ("depot00/entries_200201.txt", 3, 101, 5),
                   ("depot01/entries_200201.txt", 2, -1, 2)]
    assert [(r["line_no"], r["reason"]) for r in spark.read.parquet(quarantine).collect()] == [(3, "field_count")]
