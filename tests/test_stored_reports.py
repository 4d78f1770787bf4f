"""Reports over the stored warehouse, and reports against rows worked out by hand."""

from __future__ import annotations

import re
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bevmart import jobs
from bevmart.operators.series import monthly_series
from bevmart.plans import reports
from bevmart.plans.history import rekey_sales, take_in_late_customers
from bevmart.plans.rollup import add_load, quarterly_regions, summed
from bevmart.plans.stored import DASHBOARD, StoredWarehouse, publish_reports
from bevmart.plans.warehouse import Warehouse, current_tables, load_warehouse
from bevmart.sources.customer_xml import parse_customer_xml
from bevmart.sources.raw import SourceTables
from bevmart.streaming import loads
from bevmart.versions import read_loads, read_version, write_version
from tests.compare import normalized


@pytest.fixture(scope="module")
def loaded(spark, small_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    load_warehouse(jobs.warehouse(spark, small_root), folder)
    return StoredWarehouse(spark, current_tables(spark, folder))


def test_stored_reports_equal_those_from_raw_tables(spark, small_root, scratch, loaded):
    first = publish_reports(loaded, scratch).collect()
    assert [r.report_name for r in first] == list(DASHBOARD)
    for name in DASHBOARD:
        raw, written = getattr(jobs, name)(spark, small_root), spark.read.parquet(f"{current_tables(spark, scratch)}/{name}")
        assert normalized(written.select(raw.columns)) == normalized(raw), name
    assert publish_reports(loaded, scratch).collect() == first

    plan = loaded.star(["customer"]).where("year = 2008").groupBy("region").sum("amount")._jdf.queryExecution().executedPlan().toString()
    assert "dim_employee" not in plan and "dim_product" not in plan and "from_xml" not in plan
    assert "PartitionFilters: [isnotnull(year" in plan


def test_one_scan_feeds_all_reports(loaded):
    plan = summed(loaded.star(["customer"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and len(re.findall("ReadSchema: struct<[^>]*quantity", plan)) == 1


def test_reports_from_a_rollup_of_several_loads(spark, small_root, scratch, loaded):
    wh = jobs.warehouse(spark, small_root)
    lines = wh.raw_sale_lines
    seen, late = set(), F.pmod(F.xxhash64("order_id"), F.lit(3))
    for part in (0, 1, 2, 1):  # the last is given twice
        assert add_load(wh.resolve(lines.where(late == part)), f"{scratch}/rollup", f"part {part}") == (part not in seen)
        seen.add(part)
    publish_reports(loaded, f"{scratch}/reports", read_loads(spark, f"{scratch}/rollup", "sums"))
    publish_reports(loaded, f"{scratch}/whole")
    for name in DASHBOARD:
        one, other = (spark.read.parquet(f"{current_tables(spark, f'{scratch}/{of}')}/{name}") for of in ("reports", "whole"))
        assert normalized(one) == normalized(other), name

    star = wh.sales_star.where("sale_date IS NOT NULL").withColumn("quarter", F.trunc("sale_date", "quarter"))
    exact = {(r.quarter, r.region): r for r in star.groupBy("quarter", "region").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("amount").alias("amount"),
        F.count_distinct(F.expr("nullif(customer_key, -1)")).alias("customers")).collect()}
    found = quarterly_regions(read_loads(spark, f"{scratch}/rollup", "days")).collect()
    assert len(found) == len(exact)
    for row in found:
        of = exact[row.quarter, row.region]
        assert (row.lines, row.units, row.amount) == (of.lines, of.units or 0, of.amount or 0)
        assert abs(row.approx_customers - of.customers) <= max(1, 0.05 * of.customers)


def test_a_load_keeps_no_copy_of_its_lines(spark, small_root, scratch, monkeypatch):
    wh = jobs.warehouse(spark, small_root)
    sales = wh.resolve(wh.raw_sale_lines)
    kept = []
    monkeypatch.setattr(type(sales), "persist", lambda df, *_: kept.append(df) or df)
    assert add_load(sales, scratch, "all") and not kept


def test_customers_merged_into_a_loaded_warehouse_are_in_its_reports(spark, small_root, scratch):
    """Streams and corrections take turns on the customer dimension of a loaded warehouse; none hides the other's rows."""
    sources = SourceTables.from_parquet(spark, small_root)
    part = lambda of: sources.customer_feed.where(F.col("doc_id") % 4 == of)
    load_warehouse(Warehouse(replace(sources, customer_feed=part(0))), f"{scratch}/warehouse")
    stored = StoredWarehouse(spark, current_tables(spark, f"{scratch}/warehouse"))
    dim, fact = f"{stored.folder}/dim_customer", f"{stored.folder}/fact_sales"
    for of in (1, 2, 3):
        if of == 2:
            take_in_late_customers(spark, dim, fact, parse_customer_xml(part(of)), sources.geo_areas)
            continue
        part(of).coalesce(1).write.parquet(f"{scratch}/landing/{of}")
        docs = loads.read_landing(spark, f"{scratch}/landing", "customer_feed")
        loads.upsert_customer_dimension(docs, sources.geo_areas, dim, f"{scratch}/quarantine", f"{scratch}/checkpoint")
    whole = Warehouse(sources)
    assert normalized(stored.table("dim_customer").select(whole.dim_customer.columns)) == normalized(whole.dim_customer)
    rekey_sales(spark, fact, stored.table("dim_customer").where("customer_key = -1"), stored.table("dim_customer"))
    publish_reports(stored, f"{scratch}/reports")
    found = spark.read.parquet(f"{current_tables(spark, f'{scratch}/reports')}/customer_activity")
    assert normalized(found) == normalized(jobs.customer_activity(spark, small_root))


def test_a_failed_write_leaves_the_old_rows(spark, scratch):
    write_version(spark.range(10), scratch)
    with pytest.raises(Exception, match="broken"):
        write_version(spark.range(10).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), scratch)
    assert read_version(spark, scratch).count() == 10
    write_version(spark.range(0), scratch, after=0)
    assert read_version(spark, scratch).count() == 0
    with pytest.raises(RuntimeError, match="another job"):
        write_version(spark.range(5), scratch, after=0)


def test_sellers_top_customers_by_hand(spark):
    # Made-up sales: seller 1 has six customers, so two are on top; of the equal ones, the smaller key.
    rows = [(1, 10, Decimal(5)), (1, 10, Decimal(5)), (1, 11, Decimal(4)), (1, 12, Decimal(4)), (1, 13, None), (1, 14, Decimal(1)),
            (1, 15, Decimal(1)), (1, -1, Decimal(99)), (-1, 10, Decimal(99)), (2, 10, None)]
    star = spark.createDataFrame(rows, "employee_key long, customer_key long, amount decimal(18,2)")
    found = {r.employee_key: tuple(r)[1:] for r in reports.seller_customer_concentration(star).collect()}
    assert found == {1: (6, 2, Decimal(14), Decimal(20), 0.7), 2: (1, 1, Decimal(0), Decimal(0), None)}


def test_groups_sold_only_outside_the_window_have_zeros(spark):
    rows = [("in", "2009-01-01", 3), ("in", "2010-01-01", 5), ("out", "2011-01-01", 4), ("undated", None, 1)]
    frame = spark.createDataFrame(rows, "k string, month string, v long").selectExpr("k", "cast(month as date) month", "v")
    found = {r.k: r["values"] for r in monthly_series(frame, ["k"], "month", "v", "2008-12-01", "2009-02-01").collect()}
    assert found == {"in": [0, 3, 0], "out": [0, 0, 0]}
