"""The plans chosen for large inputs give the same rows as the small-input
plans: shuffle joins for big dimensions, any number of shuffle partitions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import bevmart.runtime as runtime
from bevmart.jobs import warehouse
from bevmart.plans import analysis, reports
from bevmart.plans.stored import StoredWarehouse
from bevmart.plans.warehouse import correct_years, write_load
from bevmart.versions import write_version


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_large_dimensions_use_a_shuffle_join_with_the_same_rows(spark, small_root, monkeypatch):
    broadcast = _rows(warehouse(spark, small_root).fact_sales)
    # Above the bound, and with no size-based broadcast left to the planner,
    # as for a dimension too large to ship.
    monkeypatch.setattr(runtime, "BROADCAST_MAX_ROWS", 0)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        fact = warehouse(spark, small_root).fact_sales
        plan = fact._jdf.queryExecution().executedPlan().toString()
        # Customers, employees and prices.
        assert plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin") == 3
        assert _rows(fact) == broadcast
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_generated_code_is_short_enough_to_be_compiled(spark, small_root):
    """The JVM interprets methods of more than 8,000 bytes for ever, so rows would pass them many times slower."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = warehouse(spark, small_root).resolved_sales._jdf.queryExecution()
        text = spark.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(plan, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text)]
    assert sizes and max(sizes) < 8000


def test_results_do_not_depend_on_partitioning(spark, small_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            star = warehouse(spark, small_root).sales_star
            results.append((_rows(reports.retail_pareto_curve(star)), _rows(reports.top_products_by_region(
                star, warehouse(spark, small_root).dim_product)), _rows(reports.monthly_sales(star))))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_cube_repeats_no_customer_for_every_split(spark, small_root):
    plan = analysis.sales_cube(warehouse(spark, small_root).sales_star)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_tasks_write_partitions_without_sorting_their_rows(spark, scratch):
    """A task may keep a file open for each of its partitions; the session's own setting is as before afterwards."""
    name = "spark.sql.maxConcurrentOutputFileWriters"

    def with_limit(frames):
        from pyspark import TaskContext

        limit = int(TaskContext.get().getLocalProperty(name) or 0)
        for frame in frames:
            yield frame.assign(open_files=limit)

    before = spark.conf.get(name)
    lines = spark.range(0, 400, 1, 1).select("id", (2000 + F.col("id") % 40).cast("int").alias("year"))
    rows = lines.mapInPandas(with_limit, "id long, year int, open_files int")
    write_load(rows, f"{scratch}/fact", partition_by=["year"])
    assert spark.conf.get(name) == before
    written = spark.read.parquet(f"{scratch}/fact")
    assert _rows(written.select("id", "year")) == _rows(lines)  # also with more years than open files
    assert {r.open_files for r in written.collect()} == {runtime.OPEN_FILES}


def test_corrected_years_are_written_without_sorting_their_rows(spark, scratch):
    name, fact = "spark.sql.maxConcurrentOutputFileWriters", f"{scratch}/fact"
    write_load(spark.range(20).select("id", (2000 + F.col("id") % 4).cast("int").alias("year"), F.lit(0).alias("amount")), fact, partition_by=["year"])

    @F.udf("int")
    def limit(_):
        from pyspark import TaskContext

        return int(TaskContext.get().getLocalProperty(name) or 0)

    correct_years(spark.read.parquet(fact), fact, [2001, 2002], {"amount": limit("id")})
    amounts = {(r.year, r.amount) for r in spark.read.parquet(fact).collect()}
    assert amounts == {(2000, 0), (2001, runtime.OPEN_FILES), (2002, runtime.OPEN_FILES), (2003, 0)}


def test_stored_dimensions_are_broadcast_by_their_rows_not_by_an_estimate(spark, scratch, monkeypatch):
    columns = "customer_key long, customer_type string, region string, state string"
    write_version(spark.createDataFrame([(1, "R", "North", "A"), (-1, None, None, None)], columns), f"{scratch}/dim_customer")
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}

    def labelled():
        sales = StoredWarehouse(spark, scratch).with_labels(spark.range(3).select(F.col("id").alias("customer_key")), ["customer"])
        return sales._jdf.queryExecution().executedPlan().toString(), _rows(sales)

    try:
        for k in keys:
            spark.conf.set(k, "-1")  # no broadcast by estimated size
        plan, rows = labelled()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        monkeypatch.setattr(runtime, "BROADCAST_MAX_ROWS", 1)
        plan, shuffled = labelled()
        assert "BroadcastHashJoin" not in plan and shuffled == rows
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
