"""Customers over time: what each was when, and corrections of stored sales
when customer documents arrive after the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.functions.dates import completed_years
from bevmart.functions.labels import CUSTOMER_AGE_GROUPS, UNKNOWN, band_label, or_unknown
from bevmart.operators.keys import UNKNOWN_KEY
from bevmart.plans.dimensions import denormalize_geography, merge_customers
from bevmart.plans.warehouse import correct_years
from bevmart.runtime import broadcast_if_small, cut_lineage
from bevmart.versions import newest, write_version


def customer_history(valid_docs: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Periods in which a customer kept type and geography.

    Of one day's documents the latest counts (then the larger doc_id), so a
    customer has at most one row a day to order. ``valid_to`` is exclusive, NULL
    for the last period; the first period also covers earlier dates.
    """
    daily = valid_docs.groupBy(F.col("customer_id").alias("customer_key"), F.to_date("received_at").alias("valid_from")).agg(
        F.max_by(F.struct("customer_type", "geo_id"), F.struct("received_at", "doc_id")).alias("now"))
    by_customer = Window.partitionBy("customer_key").orderBy("valid_from")
    before = F.lag("now").over(by_customer)
    starts = daily.select("*", (before.isNull() | ~before.eqNullSafe(F.col("now"))).alias("starts"),
                          before.isNull().alias("is_first")).where("starts")
    periods = starts.select("customer_key", "valid_from", F.lead("valid_from").over(by_customer).alias("valid_to"),
                            "is_first", "now.customer_type", "now.geo_id")
    return denormalize_geography(periods, geo_areas)


def sales_by_region_as_sold(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Yearly sales by the region and type that customers had on the sale date,
    beside the same sales by today's region and type (those of ``sales``).

    Sales are summed to customers and days before the periods are looked up.
    """
    labels = ["region", "customer_type"]
    daily = sales.where(F.col("sale_date").isNotNull()).groupBy("year", "sale_date", "customer_key", *labels).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    periods = broadcast_if_small(history.select(
        F.col("customer_key").alias("period_key"), "valid_from", "valid_to", "is_first",
        F.struct(*[or_unknown(c).alias(c) for c in labels]).alias("as_sold")))
    holds = ((F.col("customer_key") == F.col("period_key")) & (F.col("is_first") | (F.col("sale_date") >= F.col("valid_from")))
             & (F.col("valid_to").isNull() | (F.col("sale_date") < F.col("valid_to"))))
    unknown = F.struct(*[F.lit(UNKNOWN).alias(c) for c in labels])
    views = {"as_sold": F.coalesce("as_sold", unknown), "now": F.struct(*labels)}
    rows = daily.join(periods, holds, "left").select("year", F.inline(F.array(*[
        F.struct(F.lit(view).alias("view"), label.alias("label"), F.col("lines"), F.col("amount"))
        for view, label in views.items()])))

    def of(view: str, c: str, t: str):
        return F.coalesce(F.sum(F.when(F.col("view") == view, F.col(c))), F.lit(0)).cast(t).alias(f"{c}_{view}")

    return rows.groupBy("year", "label.region", "label.customer_type").agg(
        *[of(view, c, t) for view in views for c, t in (("lines", "bigint"), ("amount", "decimal(38,2)"))])


def rekey_sales(spark: SparkSession, fact_path: str, known: DataFrame, customers: DataFrame) -> DataFrame:
    """Correct a stored sales fact after customers were added or their birth dates changed.

    ``known`` is the customer dimension that the fact was built with and
    ``customers`` the new one. Lines move off the unknown customer and ages are
    restated; only years with such lines are written again, each as a whole, by
    the loads that wrote them. A repeated call finds the same rows already in
    place. Returns ``year, lines, rekeyed_lines, restated_lines, rekeyed_amount``.
    """
    old = known.select(F.col("customer_key").alias("old_key"), F.col("birth_date").alias("old_birth"))
    changed = broadcast_if_small(
        customers.where(F.col("customer_key") != UNKNOWN_KEY)
        .join(old, F.col("customer_key") == F.col("old_key"), "left")
        .where(F.col("old_key").isNull() | ~F.col("birth_date").eqNullSafe(F.col("old_birth")))
        .select(F.col("customer_key").alias("new_key"), F.col("birth_date").alias("new_birth")))
    fact = spark.read.parquet(fact_path)
    found = F.col("new_key").isNotNull()
    age = F.when(found, completed_years("new_birth", "sale_date")).otherwise(F.col("customer_age"))
    marked = fact.join(changed, F.col("customer_id") == F.col("new_key"), "left").select(
        *fact.columns, "new_key", age.alias("new_age"),
        (found & (F.col("customer_key") == UNKNOWN_KEY)).alias("rekeyed"),
        (found & (F.col("customer_key") != UNKNOWN_KEY) & ~age.eqNullSafe(F.col("customer_age"))).alias("restated"))
    years = marked.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("rekeyed").alias("rekeyed_lines"), F.count_if("restated").alias("restated_lines"),
        F.coalesce(F.sum(F.when(F.col("rekeyed"), F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("rekeyed_amount"))
    summary = years.collect()  # one row for each year
    touched = [row.year for row in summary if row.rekeyed_lines or row.restated_lines]
    if touched:
        correct_years(marked, fact_path, touched, {
            "customer_key": F.coalesce("new_key", "customer_key"),
            "customer_age": F.col("new_age"),
            "age_group": band_label("new_age", CUSTOMER_AGE_GROUPS, UNKNOWN),
        })
    return spark.createDataFrame(summary, years.schema)


def take_in_late_customers(spark: SparkSession, dim_path: str, fact_path: str, valid_docs: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Merge customer documents into the stored dimension, and correct the sales fact built with it.

    ``dim_path`` holds the dimension in versions. The fact is corrected first,
    so a run that stops in between can be repeated. Returns what ``rekey_sales``
    returns.
    """
    version = newest(spark, dim_path)
    known = spark.read.parquet(version.folder)
    merged = cut_lineage(merge_customers(known, valid_docs, geo_areas))
    summary = rekey_sales(spark, fact_path, known, merged)
    write_version(merged, dim_path, after=version.number)
    return summary
