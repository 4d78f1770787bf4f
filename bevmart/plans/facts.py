"""The two facts: integrated sales with point-in-time columns, and stock entries.

The sales plan is one pass over the sale lines: both systems are aligned and
unioned, each id is resolved against its dimension (or -1), the price in force
on the sale date is attached by an interval join, and amounts, liters, ages,
tenure and age group are computed row by row. Nothing is deduplicated and no
row is filtered, so the fact has exactly as many rows as the sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.functions.dates import completed_years, date_key, month_start
from bevmart.functions.labels import CUSTOMER_AGE_GROUPS, UNKNOWN, band_label, or_unknown
from bevmart.operators.asof import price_asof
from bevmart.operators.keys import lookup_key
from bevmart.runtime import reference_table

FACT_SALES_COLUMNS = [
    "source_system", "order_id", "sale_date", "year", "date_key", "customer_key", "employee_key",
    "product_key", "quantity", "unit_price", "amount", "liters", "customer_age", "employee_age",
    "employee_tenure", "age_group",
]

# A stored fact also keeps the source's customer id, so that lines can be moved off the unknown customer later.
STORED_SALES_COLUMNS = [*FACT_SALES_COLUMNS, "customer_id"]

SALES_STAR_COLUMNS = [
    "source_system", "order_id", "sale_date", "month", "year", "customer_key", "customer_type", "region",
    "state", "employee_key", "gender", "product_key", "category", "container", "is_diet", "quantity",
    "amount", "liters", "customer_age", "employee_age", "employee_tenure", "age_group",
]

FACT_STOCK_COLUMNS = ["file_name", "line_no", "date_key", "movement_date", "year", "product_key", "quantity"]

def line_amount(quantity: str, unit_price: str) -> Column:
    """Quantity times the unit price in force, DECIMAL(18,2); NULL if either is NULL."""
    return (F.col(quantity) * F.col(unit_price)).cast("decimal(18,2)")


def line_liters(quantity: str, volume_cm3: str) -> Column:
    """Quantity times the volume in cm3, in liters as DECIMAL(18,3), exact
    (an integer scaled by 1/1000); NULL if either is NULL."""
    units_cm3 = (F.col(quantity) * F.col(volume_cm3)).cast("decimal(20,0)")
    return (units_cm3 * F.lit(0.001).cast("decimal(4,3)")).cast("decimal(18,3)")


HISTORY = "history"
CURRENT = "current"


def history_lines(history_sales: DataFrame) -> DataFrame:
    """Older system's lines in the common sale-line layout."""
    return history_sales.select(
        F.lit(HISTORY).alias("source_system"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("sale_date").cast("date").alias("sale_date"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("employee_id").cast("bigint").alias("employee_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
    )


def current_lines(current_bills: DataFrame) -> DataFrame:
    """Current system's bill lines in the common layout; the bill's date is the sale date."""
    return current_bills.select(
        F.lit(CURRENT).alias("source_system"),
        F.col("bill_id").cast("bigint").alias("order_id"),
        F.to_date("billed_at").alias("sale_date"),
        F.col("client_id").cast("bigint").alias("customer_id"),
        F.col("seller_id").cast("bigint").alias("employee_id"),
        F.col("item_id").cast("bigint").alias("product_id"),
        F.col("units").cast("bigint").alias("quantity"),
    )


def union_sales(history_sales: DataFrame, current_bills: DataFrame) -> DataFrame:
    """Both systems aligned and concatenated, tagged by source; periods are
    disjoint, so nothing is deduplicated."""
    return history_lines(history_sales).unionByName(current_lines(current_bills))


def resolve_sale_lines(
    lines: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    products_flat: DataFrame,
    intervals: DataFrame,
    flag_fallback: bool = False,
    price_bucket_days: int | None = None,
) -> DataFrame:
    """Every fact and star column for sale lines in the common layout.

    ``customers`` and ``employees`` are the dimensions (with -1 rows), as
    materialized and size-checked by ``Warehouse.customers_for_join`` (a
    broadcast hint when small, a shuffle join otherwise); ``products_flat``
    is the flattened product and ``intervals`` the price intervals, both of
    fixed size and broadcast.
    ``price_bucket_days`` is for long price histories (see ``price_asof``).
    """
    s = lookup_key(
        lines, "customer_id", customers, "customer_key", "customer_key",
        {"birth_date": "__c_birth", "customer_type": "__c_type", "region": "__c_region", "state": "__c_state"},
    )
    s = lookup_key(
        s, "employee_id", employees, "employee_key", "employee_key",
        {"birth_date": "__e_birth", "hire_date": "__e_hire", "gender": "__e_gender"},
    )
    s = lookup_key(
        s, "product_id", reference_table(products_flat), "product_key", "product_key",
        {"volume_cm3": "__volume", "category": "__category", "container": "__container", "is_diet": "is_diet"},
    )
    # Price lookup by the resolved key: an orphan product (-1) finds no price.
    s = price_asof(s, intervals, "product_key", "sale_date", "unit_price",
                   fallback_col="fallback_priced" if flag_fallback else None, bucket_days=price_bucket_days)
    qty = F.col("quantity")
    extra = ["fallback_priced"] if flag_fallback else []
    # The group is made from the finished age, in a step of its own: with the age worked out again for every bound, the
    # code that Spark generates for this plan would be too long for the JVM to compile, and run many times slower.
    return s.withColumn("customer_age", completed_years("__c_birth", "sale_date")).select(
        "source_system",
        "order_id",
        "sale_date",
        F.year("sale_date").alias("year"),
        date_key("sale_date").alias("date_key"),
        month_start("sale_date").alias("month"),
        "customer_id",
        "customer_key",
        "employee_key",
        "product_key",
        qty.alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        line_amount("quantity", "unit_price").alias("amount"),
        line_liters("quantity", "__volume").alias("liters"),
        "customer_age",
        completed_years("__e_birth", "sale_date").alias("employee_age"),
        completed_years("__e_hire", "sale_date").alias("employee_tenure"),
        band_label("customer_age", CUSTOMER_AGE_GROUPS, UNKNOWN).alias("age_group"),
        or_unknown("__c_type").alias("customer_type"),
        or_unknown("__c_region").alias("region"),
        or_unknown("__c_state").alias("state"),
        or_unknown("__e_gender").alias("gender"),
        or_unknown("__category").alias("category"),
        or_unknown("__container").alias("container"),
        "is_diet",
        *extra,
    )


PRODUCT_SALES_COLUMNS = [
    "source_system", "order_id", "sale_date", "month", "year", "product_key", "category", "container", "is_diet",
    "quantity", "unit_price", "amount", "liters",
]


def resolve_product_lines(lines: DataFrame, products_flat: DataFrame, intervals: DataFrame,
                          price_bucket_days: int | None = None) -> DataFrame:
    """Sale lines resolved against products and prices only.

    Product key, price, amount and liters are computed exactly as in
    ``resolve_sale_lines``; customer and salesperson are not looked up. Reports
    that use no customer or salesperson attribute read this narrower star and
    skip those dimensions altogether.
    """
    s = lookup_key(
        lines, "product_id", reference_table(products_flat), "product_key", "product_key",
        {"volume_cm3": "__volume", "category": "__category", "container": "__container", "is_diet": "is_diet"},
    )
    s = price_asof(s, intervals, "product_key", "sale_date", "unit_price", bucket_days=price_bucket_days)
    qty = F.col("quantity")
    return s.select(
        "source_system",
        "order_id",
        "sale_date",
        month_start("sale_date").alias("month"),
        F.year("sale_date").alias("year"),
        "product_key",
        or_unknown("__category").alias("category"),
        or_unknown("__container").alias("container"),
        "is_diet",
        qty.alias("quantity"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        line_amount("quantity", "unit_price").alias("amount"),
        line_liters("quantity", "__volume").alias("liters"),
    )


def fact_sales(resolved: DataFrame) -> DataFrame:
    return resolved.select(*FACT_SALES_COLUMNS)


def stored_sales(resolved: DataFrame) -> DataFrame:
    return resolved.select(*STORED_SALES_COLUMNS)


def sales_star(resolved: DataFrame) -> DataFrame:
    return resolved.select(*SALES_STAR_COLUMNS)


def fact_stock(valid_movements: DataFrame, products: DataFrame) -> DataFrame:
    """One row per valid movement line, keyed to its date and product (-1 when
    unknown). No balance and no link to sales."""
    s = lookup_key(valid_movements, "product_id", reference_table(products), "product_key", "product_key")
    return s.select(
        "file_name",
        "line_no",
        date_key("movement_date").alias("date_key"),
        "movement_date",
        F.year("movement_date").alias("year"),
        "product_key",
        "quantity",
    )
