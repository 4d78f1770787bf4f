"""Loads: staging and warehouse reruns, the one-year reload, the fact's
invariants, and the shape of the fact's plan."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import bevmart.plans.warehouse as plans
from bevmart.jobs import warehouse
from bevmart.plans.warehouse import Warehouse, current_tables, load_warehouse, reload_sales_year, write_load
from bevmart.runtime import cut_lineage
from bevmart.sources.raw import SourceTables, read_staging, stage_sources
from bevmart.streaming import loads
from bevmart.versions import read_version


def test_staging_rerun_replaces(spark, small_root, scratch):
    sources = SourceTables.from_parquet(spark, small_root)
    first = {r["table_name"]: r["row_count"] for r in stage_sources(sources, scratch).collect()}
    second = {r["table_name"]: r["row_count"] for r in stage_sources(sources, scratch).collect()}
    assert first == second
    staged = read_staging(spark, scratch)
    for name, df in sources.as_dict().items():
        assert df.schema == getattr(staged, name).schema
        assert df.exceptAll(getattr(staged, name)).count() == 0 and first[name] == df.count()


def test_warehouse_load_is_rerunnable(spark, small_root, scratch):
    wh = warehouse(spark, small_root)
    first = {r["table_name"]: r["row_count"] for r in load_warehouse(wh, scratch).collect()}
    fact1 = spark.read.parquet(f"{current_tables(spark, scratch)}/fact_sales")
    rows1 = sorted(map(tuple, fact1.select(sorted(fact1.columns)).collect()), key=str)
    second = {r["table_name"]: r["row_count"] for r in load_warehouse(warehouse(spark, small_root), scratch).collect()}
    tables = current_tables(spark, scratch)
    fact2 = spark.read.parquet(f"{tables}/fact_sales")
    assert first == second
    assert rows1 == sorted(map(tuple, fact2.select(sorted(fact2.columns)).collect()), key=str)
    sources = wh.sources
    assert first["fact_sales"] == sources.history_sales.count() + sources.current_bills.count()
    for key, dim in [("customer_key", "dim_customer"), ("employee_key", "dim_employee"), ("product_key", "dim_product")]:
        keys = read_version(spark, f"{tables}/{dim}").select(key)
        assert fact2.select(key).join(keys, key, "left_anti").count() == 0
    assert os.path.isdir(f"{tables}/quarantine_customer_docs") and os.path.isdir(f"{tables}/quarantine_stock_lines")


def test_reload_one_year_leaves_other_years(spark, small_root, scratch):
    wh = warehouse(spark, small_root)
    path = f"{scratch}/fact_sales"
    write_load(wh.fact_sales, path, partition_by=["year"])

    def files(year):
        folder = f"{path}/year={year}/load=batch"
        return {n: os.stat(os.path.join(folder, n)).st_mtime_ns for n in os.listdir(folder)}

    before = {y: files(y) for y in (2006, 2007, 2008)}
    old_2009 = files(2009)
    out = {r["year"]: (r["row_count"], r["amount"]) for r in reload_sales_year(wh, path, 2009).collect()}
    assert {y: files(y) for y in (2006, 2007, 2008)} == before
    assert files(2009) != old_2009
    expected = wh.fact_sales.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a")).collect()
    assert {r["year"]: r["n"] for r in expected} == {y: v[0] for y, v in out.items()}
    # A year that the sources no longer hold is emptied.
    sources = replace(wh.sources, current_bills=wh.sources.current_bills.where("year(billed_at) <> 2009"))
    gone = reload_sales_year(Warehouse(sources), path, 2009)
    assert {r["year"]: r["row_count"] for r in gone.collect()} == {y: v[0] for y, v in out.items() if y != 2009}


def test_rebuilt_years_are_written_once(spark, small_root, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(plans, "cut_lineage", lambda df: kept.append(df) or cut_lineage(df))
    wh, path = warehouse(spark, small_root), f"{scratch}/fact_sales"
    write_load(wh.stored_sales, path, partition_by=["year"])
    reload_sales_year(wh, path, 2009)
    assert not kept


def test_a_rebuilt_year_replaces_rows_of_every_load(spark, small_root, scratch):
    wh, path = warehouse(spark, small_root), f"{scratch}/fact_sales"
    write_load(wh.stored_sales, path, partition_by=["year"])
    whole = sorted(spark.read.parquet(path).groupBy("year").count().collect(), key=str)
    write_load(wh.stored_sales.where("year = 2009").limit(7), path, "stream", ["year"])
    reload_sales_year(wh, path, 2009)
    assert sorted(spark.read.parquet(path).groupBy("year").count().collect(), key=str) == whole


def test_corrected_years_are_written_once(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(plans, "cut_lineage", lambda df: kept.append(df) or cut_lineage(df))
    rows = spark.createDataFrame([(1, 2008, 5), (2, 2009, 6), (3, None, 7)], "order_id long, year int, amount int")
    for load in ("batch", "stream"):
        write_load(rows, scratch, load, ["year"])
    plans.correct_years(spark.read.parquet(scratch), scratch, [2008, None], {"amount": F.col("amount") * 10})
    found = sorted((r.order_id, r.load, r.amount) for r in spark.read.parquet(scratch).collect())
    assert found == [(1, "batch", 50), (1, "stream", 50), (2, "batch", 6), (2, "stream", 6), (3, "batch", 70), (3, "stream", 70)]
    assert not kept


def test_failed_load_leaves_the_old_tables(spark, small_root, scratch):
    from tests.conftest import tables

    load_warehouse(warehouse(spark, small_root), scratch)
    before = current_tables(spark, scratch)
    with pytest.raises(Exception, match="conflicting rows"):
        load_warehouse(warehouse(spark, tables("odd")), scratch)
    assert current_tables(spark, scratch) == before
    assert read_version(spark, f"{before}/dim_employee").count() > 1


def test_streams_add_to_loaded_facts(spark, small_root, scratch):
    wh = warehouse(spark, small_root)
    load_warehouse(wh, f"{scratch}/warehouse")
    folder = current_tables(spark, f"{scratch}/warehouse")
    count = lambda name: spark.read.parquet(f"{folder}/{name}").count()
    sales, stock = count("fact_sales"), count("fact_stock")
    for drop in range(2):  # the second start goes on from the checkpoint
        wh.sources.current_bills.limit(5).coalesce(1).write.parquet(f"{scratch}/bills/{drop}")
        bills = loads.read_landing(spark, f"{scratch}/bills", "current_bills")
        loads.ingest_current_bills(bills, wh.customers_for_join, wh.employees_for_join, wh.product_flat, wh.price_intervals,
                                   f"{folder}/fact_sales", f"{scratch}/bills-checkpoint")
        os.makedirs(f"{scratch}/stock/stock", exist_ok=True)
        # A made-up file name with a blank, a percent sign and the folder's own name.
        with open(f"{scratch}/stock/stock/day {drop}+a%20b.txt", "w", encoding="utf-8") as f:
            f.write("101;2008-01-03;5\n")
        loads.ingest_stock_files(loads.stock_file_lines(spark, f"{scratch}/stock"), wh.dim_product, f"{folder}/fact_stock",
                                 f"{folder}/quarantine_stock_lines", f"{scratch}/stock-checkpoint")
    assert count("fact_sales") == sales + 10 and count("fact_stock") == stock + 2
    names = {r[0] for r in spark.read.parquet(f"{folder}/fact_stock").where("load <> 'batch'").select("file_name").collect()}
    assert names == {"stock/day 0+a%20b.txt", "stock/day 1+a%20b.txt"}


def test_fact_keeps_repeated_lines(spark, small_root):
    wh = warehouse(spark, small_root)
    repeated = wh.sale_lines.groupBy(*wh.sale_lines.columns).count().where("count > 1").count()
    assert repeated > 0
    assert wh.fact_sales.count() == wh.sale_lines.count()


def test_fact_plan_has_no_cartesian_or_python(spark, small_root):
    plan = warehouse(spark, small_root).fact_sales._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_reports_read_only_needed_columns(spark, small_root):
    from bevmart.plans.reports import region_ranking

    plan = region_ranking(warehouse(spark, small_root).sales_star)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "history_sales.parquet" in line][0]
    assert "order_id" not in scan.split("ReadSchema:")[1]


def test_conflicting_staff_rows_stop_the_load(spark):
    from tests.conftest import tables

    wh = warehouse(spark, tables("odd"))
    # Identical repeated catalogue rows are fine; two different rows for one
    # employee id are not, and whatever needs the employee dimension fails.
    assert wh.dim_product.count() == wh.sources.product_catalog.distinct().count() + 1
    with pytest.raises(Exception, match="conflicting rows"):
        wh.dim_employee.collect()
    with pytest.raises(Exception, match="conflicting rows"):
        wh.product_sales.agg(F.sum("quantity")).collect()
