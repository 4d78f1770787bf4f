"""The six dimensions of the sales star and the flattened product.

Customer, employee and product keep their source ids as keys and get an
unknown member with key -1, so a sale with a missing or orphan id keeps its
row. Category and presentation are numbered from 1 in sorted order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.functions.cleaning import clean_columns
from bevmart.functions.dates import date_key
from bevmart.functions.labels import UNKNOWN, is_diet
from bevmart.operators.keys import UNKNOWN_KEY, add_unknown_member, require_unique
from bevmart.runtime import reference_table

# How each source's columns are cleaned; see ``functions.cleaning``.
STAFF_CLEANING = {"full_name": "label", "gender": "gender", "birth_serial": "serial_date", "hire_serial": "serial_date"}
CATALOG_CLEANING = {"name": "label", "category": "category", "container": "container"}
GEOGRAPHY_CLEANING = {"state": "text", "region": "text"}


def dim_date(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Daily calendar with a real DATE column and its parts; key yyyyMMdd."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        ((F.dayofweek(d) + 5) % 7 + 1).alias("iso_weekday"),
    )


def denormalize_geography(customers: DataFrame, geo_areas: DataFrame, on: str = "geo_id") -> DataFrame:
    """Copy the trimmed state and region onto each customer row (a left join
    on the geography id; no match, or an empty name, gives NULL). Geography is
    a fixed-size reference table and is broadcast."""
    geo = reference_table(clean_columns(geo_areas, GEOGRAPHY_CLEANING).select(F.col("geo_id").alias("__g"), "state", "region"))
    return customers.join(geo, F.col(on) == F.col("__g"), "left").select(*customers.columns, "state", "region")


# A stored customer dimension also keeps the version of the document behind each row,
# so that documents arriving later can be merged into it.
CUSTOMER_COLUMNS = ["customer_key", "name", "customer_type", "birth_date", "geo_id", "state", "region"]
CUSTOMER_VERSION = ["received_at", "doc_id"]


def stored_customers(valid_docs: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """The customer dimension with the version of each row: latest received_at, then larger doc_id."""
    latest = valid_docs.groupBy(F.col("customer_id").alias("customer_key")).agg(F.max_by(
        F.struct("name", "customer_type", "birth_date", "geo_id", *CUSTOMER_VERSION), F.struct(*CUSTOMER_VERSION)).alias("c"))
    return add_unknown_member(
        denormalize_geography(latest.select("customer_key", "c.*"), geo_areas),
        "customer_key",
        {"name": UNKNOWN, "customer_type": UNKNOWN, "state": UNKNOWN, "region": UNKNOWN},
    ).select(*CUSTOMER_COLUMNS, *CUSTOMER_VERSION)


def merge_customers(stored: DataFrame, valid_docs: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """A stored customer dimension after more documents: the newest version of each
    customer wins, so older or repeated documents change nothing."""
    fields = ["name", "customer_type", "birth_date", "geo_id", *CUSTOMER_VERSION]
    known = stored.where(F.col("customer_key") != UNKNOWN_KEY).select(F.col("customer_key").alias("customer_id"), *fields)
    return stored_customers(known.unionByName(valid_docs.select("customer_id", *fields)), geo_areas)


def dim_customer(valid_docs: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Latest valid document per customer, typed R or W, with state and region
    inline, plus the unknown member."""
    return stored_customers(valid_docs, geo_areas).select(*CUSTOMER_COLUMNS)


def dim_employee(staff_sheet: DataFrame, check: bool = True) -> DataFrame:
    """One row per employee id, plus the unknown member.

    Junk rows (no id) are dropped and identical rows count once; two
    different rows for one id stop the load.
    """
    rows = staff_sheet.where(F.col("employee_id").isNotNull()).distinct()
    if check:
        rows = require_unique(rows, "employee_id", "staff sheet")
    dim = clean_columns(rows, STAFF_CLEANING).select(
        F.col("employee_id").alias("employee_key"),
        F.col("full_name").alias("name"),
        "gender",
        F.col("birth_serial").alias("birth_date"),
        F.col("hire_serial").alias("hire_date"),
    )
    return add_unknown_member(dim, "employee_key", {"name": UNKNOWN, "gender": UNKNOWN})


def _catalog_keys(catalog: DataFrame, check: bool = True) -> DataFrame:
    """One pass over the distinct catalogue rows: cleaned category and
    container, the category key (rank of the category name) and the
    presentation key (rank of the volume and container pair).

    Rows without a valid category or presentation sort after every valid one,
    so they never shift the numbering, and get a NULL key. The catalogue is a
    fixed-size reference table, so these windows are tiny.
    """
    rows = catalog.distinct()
    if check:
        rows = require_unique(rows, "product_id", "product catalogue")
    cleaned = clean_columns(rows, CATALOG_CLEANING).select("product_id", "name", "category", "volume_cm3", "container")
    has_pres = F.col("volume_cm3").isNotNull() & F.col("container").isNotNull()
    by_category = Window.orderBy(F.col("category").asc_nulls_last())
    by_pres = Window.orderBy((~has_pres).asc(), F.col("volume_cm3").asc(), F.col("container").asc())
    return cleaned.select(
        "*",
        F.when(F.col("category").isNotNull(), F.dense_rank().over(by_category)).cast("int").alias("category_key"),
        F.when(has_pres, F.dense_rank().over(by_pres)).cast("int").alias("presentation_key"),
    )


def dim_category(catalog: DataFrame) -> DataFrame:
    """Distinct cleaned categories of the catalogue, numbered by name from 1."""
    return (
        _catalog_keys(catalog, check=False)
        .where(F.col("category_key").isNotNull())
        .select("category_key", "category")
        .distinct()
    )


def dim_presentation(catalog: DataFrame) -> DataFrame:
    """Distinct (volume, container) pairs, numbered by volume then container."""
    return (
        _catalog_keys(catalog, check=False)
        .where(F.col("presentation_key").isNotNull())
        .select("presentation_key", "volume_cm3", "container")
        .distinct()
    )


def dim_product(catalog: DataFrame, check: bool = True) -> DataFrame:
    """Products with keys into category and presentation and a diet flag, plus
    the unknown member. Two different catalogue rows for one id stop the load."""
    dim = _catalog_keys(catalog, check).select(
        F.col("product_id").alias("product_key"),
        "name",
        "category_key",
        "presentation_key",
        is_diet("name").alias("is_diet"),
    )
    return add_unknown_member(dim, "product_key", {"name": UNKNOWN})


def product_flat(catalog: DataFrame, check: bool = True) -> DataFrame:
    """The flattened product straight from the catalogue, in the same pass
    that numbers its keys (see ``flatten_product``)."""
    keyed = _catalog_keys(catalog, check).select(
        F.col("product_id").alias("product_key"),
        "name",
        F.coalesce(F.when(F.col("category_key").isNotNull(), F.col("category")), F.lit(UNKNOWN)).alias("category"),
        F.when(F.col("presentation_key").isNotNull(), F.col("volume_cm3")).alias("volume_cm3"),
        F.coalesce(F.when(F.col("presentation_key").isNotNull(), F.col("container")), F.lit(UNKNOWN)).alias("container"),
        is_diet("name").alias("is_diet"),
    )
    unknown = keyed.sparkSession.range(1).select(
        F.lit(-1).cast("bigint").alias("product_key"), F.lit(UNKNOWN).alias("name"), F.lit(UNKNOWN).alias("category"),
        F.lit(None).cast("int").alias("volume_cm3"), F.lit(UNKNOWN).alias("container"),
        F.lit(None).cast("boolean").alias("is_diet"),
    )
    return keyed.unionByName(unknown)


def flatten_product(products: DataFrame, categories: DataFrame, presentations: DataFrame) -> DataFrame:
    """The product snowflake resolved to one flat row per product, -1 included.

    Without a category the label is Unknown; without a presentation the
    container is Unknown and the volume NULL.
    """
    return (
        products.join(reference_table(categories), "category_key", "left")
        .join(reference_table(presentations), "presentation_key", "left")
        .select(
            "product_key",
            "name",
            F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
            "volume_cm3",
            F.coalesce("container", F.lit(UNKNOWN)).alias("container"),
            "is_diet",
        )
    )
