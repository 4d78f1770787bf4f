"""Reports read from the stored warehouse instead of the raw sources.

A stored ``fact_sales`` has keys, price and amounts resolved already, so a
report joins only the dimensions whose attributes it uses, and a filter on
``year`` skips the files of other years. The dashboard's reports share one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import month_start
from bevmart.functions.labels import or_unknown
from bevmart.plans import reports
from bevmart.plans.dimensions import flatten_product
from bevmart.plans.facts import FACT_SALES_COLUMNS
from bevmart.plans.rollup import GRAINS, summed
from bevmart.plans.warehouse import DIMENSION_TABLES, write_table
from bevmart.runtime import broadcast_stored
from bevmart.versions import finish, new_folder, read_version

# Star attributes that come from a dimension.
ATTRIBUTES = {
    "customer": ("customer_type", "region", "state"),
    "employee": ("gender",),
    "product": ("category", "container", "is_diet"),
}


class StoredWarehouse:
    """The tables that a load has written to ``folder`` (see ``warehouse.current_tables``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        return read_version(self.spark, path) if name in DIMENSION_TABLES else self.spark.read.parquet(path)

    @property
    def product_flat(self) -> DataFrame:
        return flatten_product(self.table("dim_product"), self.table("dim_category"), self.table("dim_presentation"))

    def with_labels(self, rows: DataFrame, dimensions: Iterable[str]) -> DataFrame:
        """``rows`` with the attributes of ``dimensions`` (keys of ``ATTRIBUTES``)."""
        for name in dimensions:
            source = self.product_flat if name == "product" else broadcast_stored(self.table(f"dim_{name}"))
            labels = [F.col(c) if c == "is_diet" else or_unknown(c).alias(c) for c in ATTRIBUTES[name]]
            rows = rows.join(source.select(f"{name}_key", *labels), f"{name}_key", "left")
        return rows

    def star(self, dimensions: Iterable[str] = tuple(ATTRIBUTES)) -> DataFrame:
        """One row for each stored sale line, with the attributes of ``dimensions``."""
        rows = self.table("fact_sales").select(*FACT_SALES_COLUMNS, month_start("sale_date").alias("month"))
        return self.with_labels(rows, dimensions)


# The management dashboard: each report, the sums that it reads (see ``rollup.GRAINS``) with the dimensions that label
# them, and how it is made.
DASHBOARD: dict[str, tuple[str, tuple[str, ...], Callable[[StoredWarehouse, DataFrame], DataFrame]]] = {
    "monthly_sales": ("product", (), lambda _, sales: reports.monthly_sales(sales)),
    "seasonality_index": ("product", (), lambda _, sales: reports.seasonality_index(sales)),
    "category_peak_months": ("product", ("product",), lambda _, sales: reports.category_peak_months(sales)),
    "presentation_mix": ("product", (), lambda stored, sales: reports.presentation_mix(sales, stored.product_flat)),
    "customer_activity": ("customer", ("customer",), lambda _, sales: reports.customer_activity(sales)),
    "sales_by_age_group": ("product", (), lambda _, sales: reports.sales_by_age_group(sales)),
    "region_ranking": ("product", (), lambda _, sales: reports.region_ranking(sales)),
    "category_mix_by_region": ("product", ("product",), lambda _, sales: reports.category_mix_by_region(sales)),
    "discontinuation_candidates": ("product", (), lambda stored, sales: reports.discontinuation_candidates(sales, stored.product_flat)),
    "promising_sellers": ("seller", (), lambda stored, sales: reports.promising_sellers(sales, stored.table("dim_employee"))),
    "sales_by_gender": ("seller", ("employee",), lambda _, sales: reports.sales_by_gender(sales)),
    "sales_by_gender_age_band": ("seller", ("employee",), lambda _, sales: reports.sales_by_gender_age_band(sales)),
    "sales_by_tenure_band": ("seller", (), lambda _, sales: reports.sales_by_tenure_band(sales)),
    "diet_trend": ("product", ("product",), lambda _, sales: reports.diet_trend(sales)),
    "container_trend": ("product", ("product",), lambda _, sales: reports.container_trend(sales)),
    "retail_pareto_share": ("customer", ("customer",), lambda _, sales: reports.retail_pareto_share(sales)),
    "forecast_total_sales": ("product", (), lambda _, sales: reports.forecast_total_sales(sales)),
}


def publish_reports(stored: StoredWarehouse, target: str, sums: DataFrame | None = None) -> DataFrame:
    """Compute every report of the dashboard and store it below ``target``, in place of earlier ones.

    The sale lines are scanned once and summed up (see ``rollup.summed``); all
    reports read the sums. With the ``sums`` of a rollup, no sale line is read.
    The new reports take the place of the earlier ones together, when all are
    written; ``current_tables`` names their folder. Returns ``report_name,
    row_count, amount_total``; the total is NULL for a report without a column
    ``amount``.
    """
    spark, folder = stored.spark, new_folder(target)
    if sums is None:
        write_table(summed(stored.star(["customer"])), f"{folder}/sums")
        sums = spark.read.parquet(f"{folder}/sums")
    summary = []
    for name, (grain, dimensions, report) in DASHBOARD.items():
        # A month stands for the dates in it, so undated lines stay undated.
        sales = sums.where(F.col("grain") == grain).select(*GRAINS[grain], "lines", "quantity", "amount", "liters")
        sales = sales.withColumn("sale_date", F.col("month")) if "month" in sales.columns else sales
        path = f"{folder}/{name}"
        write_table(report(stored, stored.with_labels(sales, dimensions)), path)
        written = spark.read.parquet(path)
        total = F.sum("amount") if "amount" in written.columns else F.lit(None)
        count, amount = written.agg(F.count(F.lit(1)), total.cast("decimal(38,2)")).first()
        summary.append((name, count, amount))
    finish(spark, target, folder)
    return spark.createDataFrame(summary, "report_name STRING, row_count BIGINT, amount_total DECIMAL(38,2)")
