"""Sales summed up once, so that reports don't scan the sale lines again.

``summed`` reduces sale lines in one pass to three small tables in one, which
all reports of the dashboard read instead of the lines. A rollup keeps such
sums for every load of new lines: a load adds its own rows and reads none of
the earlier ones. Sums add up over loads. Distinct customers don't, so days hold
sketches of them, which merge without counting a customer twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.functions.dates import quarter_start
from bevmart.operators.keys import UNKNOWN_KEY
from bevmart.versions import finish, finished, new_folder

# What each part of the sums is grouped by. Labels of products, customers and sellers are joined when a report asks for them.
GRAINS = {
    "product": ("month", "year", "region", "age_group", "product_key"),
    "customer": ("month", "year", "customer_key"),
    "seller": ("year", "employee_age", "employee_tenure", "employee_key"),
}

# Base-2 logarithm of a sketch's size; the error of a count is about 0.8%.
SKETCH = 14


def _sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in ("quantity", "amount", "liters")]]


def summed(sales: DataFrame) -> DataFrame:
    """Sale lines summed to each of ``GRAINS`` in one pass: grain, the columns of all grains, lines and sums.

    Columns of other grains are NULL. Reports that sum or count distinct keys
    find the same in these rows as in the lines.
    """
    columns = list(dict.fromkeys(c for grain in GRAINS.values() for c in grain))
    grain = F.coalesce(*[F.when(F.grouping(columns[-1]) == 0, F.lit(name)) for name, columns in GRAINS.items()])
    return sales.groupingSets([[F.col(c) for c in of] for of in GRAINS.values()], *[F.col(c) for c in columns]).agg(
        grain.alias("grain"), *_sums()).select("grain", *columns, "lines", "quantity", "amount", "liters")


def by_day(sales: DataFrame) -> DataFrame:
    """Sale lines summed to days and regions, with a sketch of the known customers; dated lines only."""
    customer = F.when(F.col("customer_key") != UNKNOWN_KEY, F.col("customer_key"))
    return sales.where(F.col("sale_date").isNotNull()).groupBy("sale_date", "region").agg(
        *_sums(), F.hll_sketch_agg(customer, SKETCH).alias("customers"))


def add_load(sales: DataFrame, root: str, load: str) -> bool:
    """Add the lines of one load to the rollup below ``root``.

    ``sales`` are its lines with keys and labels, as ``facts.resolve_sale_lines``
    gives them. Nothing else is read. They are worked out for each of the two
    parts, with the columns that it sums, which costs less than keeping every
    line with all its columns. A load that the rollup holds already,
    known by its name, changes nothing; one that failed can be given again.
    Returns whether the load was new. ``versions.read_loads`` reads the parts
    ``days`` (see ``by_day``) and ``sums`` (see ``summed``) of all loads.
    """
    spark = sales.sparkSession
    if not finished(spark, root).where(F.col("name") == load).isEmpty():
        return False
    folder = new_folder(root)
    by_day(sales).write.parquet(f"{folder}/days")
    summed(sales).write.parquet(f"{folder}/sums")
    finish(spark, root, folder, name=load)
    return True


def quarterly_regions(days: DataFrame) -> DataFrame:
    """Sales of each quarter and region, with the estimated number of customers, from the days of a rollup."""
    total = lambda c, t: F.coalesce(F.sum(c), F.lit(0)).cast(t)
    return days.groupBy(quarter_start("sale_date").alias("quarter"), "region").agg(
        total("lines", "bigint").alias("lines"), total("quantity", "bigint").alias("units"), total("amount", "decimal(38,2)").alias("amount"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("double").alias("approx_customers"))
