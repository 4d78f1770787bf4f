"""Inbound stock reports, as recorded: counts and units, never a balance.

Stock entries and sales cover different years, so no stock figure is joined
to sales and no running total is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bevmart.functions.dates import month_start
from bevmart.functions.labels import UNKNOWN
from bevmart.operators.keys import UNKNOWN_KEY
from bevmart.runtime import reference_table


def stock_entries_monthly(fact_stock: DataFrame) -> DataFrame:
    """Entries and units per month and product (-1 for unknown products)."""
    return fact_stock.groupBy(month_start("movement_date").alias("month"), "product_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def stock_entries_by_category_year(fact_stock: DataFrame, products_flat: DataFrame) -> DataFrame:
    """Entries, units and distinct known products per year and category."""
    cats = reference_table(products_flat.select("product_key", F.col("category").alias("__category")))
    return (
        fact_stock.join(cats, "product_key", "left")
        .groupBy("year", F.coalesce("__category", F.lit(UNKNOWN)).alias("category"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count_distinct(F.when(F.col("product_key") != UNKNOWN_KEY, F.col("product_key"))).alias("products"),
        )
    )


def stock_entries_by_depot_month(fact_stock: DataFrame) -> DataFrame:
    """Entries, units and distinct known products per depot and month; the
    depot is the first folder of the stock file's name."""
    depot = F.when(F.instr("file_name", "/") > 0, F.substring_index("file_name", "/", 1)).otherwise(F.lit(UNKNOWN))
    return fact_stock.groupBy(depot.alias("depot"), month_start("movement_date").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct(F.when(F.col("product_key") != UNKNOWN_KEY, F.col("product_key"))).alias("products"),
    )
