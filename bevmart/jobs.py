"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (``{root}/{table}.parquet``) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Jobs that write
(staging, warehouse, reloads, builders) put their tables in a fresh folder
under the session's shared checkpoint folder and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.plans import analysis, history, quality, reports, stock, trends
from bevmart.plans.facts import FACT_SALES_COLUMNS, FACT_STOCK_COLUMNS, history_lines
from bevmart.plans.handover import seller_handover as find_handover
from bevmart.plans.stored import StoredWarehouse, publish_reports
from bevmart.plans.warehouse import Warehouse, load_warehouse as _load_warehouse
from bevmart.plans.warehouse import reload_sales_year as _reload_sales_year
from bevmart.plans.warehouse import current_tables, write_load, write_table
from bevmart.runtime import fresh_folder
from bevmart.sources.raw import SourceTables
from bevmart.sources.raw import read_source, read_staging
from bevmart.sources.raw import stage_sources as _stage_sources
from bevmart.sources.staff import read_staff_workbook as _read_staff_workbook


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse model over the raw tables under ``root``."""
    return Warehouse(SourceTables.from_parquet(spark, root))


def _star(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).sales_star


def _product_star(spark: SparkSession, root: str) -> DataFrame:
    """The narrower star for reports that read only product, price and time."""
    return warehouse(spark, root).product_sales


def _written(spark: SparkSession, name: str, df: DataFrame, columns: list[str] | None = None,
             partition_by: list[str] | None = None) -> DataFrame:
    path = fresh_folder(spark, name)
    write_table(df, path, partition_by)
    back = spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
    return back.select(*[F.col(c).cast(df.schema[c].dataType) for c in (columns or df.columns)])


# --- staging and loads --------------------------------------------------------------

def stage_sources(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the eight raw sources unchanged as staging tables below ``target``,
    in place of earlier ones; by default in a fresh folder."""
    return _stage_sources(SourceTables.from_parquet(spark, root), target or fresh_folder(spark, "staging"))


def load_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The two load layers: land the raw sources in staging, then build and
    write the six dimensions and two facts from the staged copies.

    With a ``target`` folder, a load that succeeds takes the place of the one
    before; by default the warehouse goes to a fresh folder."""
    staging = fresh_folder(spark, "staging")
    _stage_sources(SourceTables.from_parquet(spark, root), staging)
    return _load_warehouse(Warehouse(read_staging(spark, staging)), target or fresh_folder(spark, "warehouse"))


def reload_sales_year(spark: SparkSession, root: str, year: int = 2009) -> DataFrame:
    """Write the sales fact, then rebuild one year of it in place."""
    wh = warehouse(spark, root)
    path = fresh_folder(spark, "fact_sales")
    write_load(wh.stored_sales, path, partition_by=["year"])
    return _reload_sales_year(wh, path, year)


# --- sources ---------------------------------------------------------------------------

def parse_customer_xml(spark: SparkSession, root: str) -> DataFrame:
    """Every valid customer document as typed columns, all versions kept."""
    return warehouse(spark, root).valid_customer_docs


def quarantine_customer_docs(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the customer documents that cannot be loaded, with the reason."""
    return _written(spark, "quarantine_customer_docs", warehouse(spark, root).quarantined_customer_docs)


def read_staff_workbook(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows as staged: junk rows (no id) removed, date serials turned into dates."""
    return _read_staff_workbook(SourceTables.from_parquet(spark, root).staff_sheet)


def parse_stock_text(spark: SparkSession, root: str) -> DataFrame:
    """Valid stock movement lines as typed rows; headers, blanks and comments skipped."""
    return warehouse(spark, root).stock_movements


def quarantine_stock_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the stock lines that are neither skipped nor valid, with the first failing check."""
    return _written(spark, "quarantine_stock_lines", warehouse(spark, root).quarantined_stock_lines)


def source_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw source and outcome (accepted, skipped, or rejected by reason)."""
    return quality.source_quality_summary(warehouse(spark, root))


def customer_feed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: documents received, distinct versions, whether type or region changed."""
    return quality.customer_feed_versions(warehouse(spark, root).valid_customer_docs)


# --- dimensions and facts ------------------------------------------------------------

def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of every day from 2000 to 2009, and of the whole year of any fact date outside."""
    return _written(spark, "dim_date", warehouse(spark, root).dim_date())


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the customer dimension: newest valid document per customer, geography inline."""
    return _written(spark, "dim_customer", warehouse(spark, root).dim_customer)


def build_dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the employee dimension; conflicting rows for one id stop it."""
    return _written(spark, "dim_employee", warehouse(spark, root).dim_employee)


def build_dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the category sub-dimension, numbered by name."""
    return _written(spark, "dim_category", warehouse(spark, root).dim_category)


def build_dim_presentation(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the presentation sub-dimension (volume and container pairs)."""
    return _written(spark, "dim_presentation", warehouse(spark, root).dim_presentation)


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the product dimension with category, presentation and diet flag."""
    return _written(spark, "dim_product", warehouse(spark, root).dim_product)


def build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales fact partitioned by year and return it; the returned
    frame fails on evaluation if the fact lost or added a line."""
    wh = warehouse(spark, root)
    fact = _written(spark, "fact_sales", wh.fact_sales, FACT_SALES_COLUMNS, ["year"])
    written = fact.count()
    expected = wh.raw_sale_lines.count()
    if written != expected:
        raise RuntimeError(f"fact_sales holds {written} rows for {expected} source lines")
    return fact


def build_fact_stock(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the stock fact: one row per valid inbound movement, no balance."""
    return _written(spark, "fact_stock", warehouse(spark, root).fact_stock, FACT_STOCK_COLUMNS)


def price_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each product's cleaned price history as validity intervals."""
    return warehouse(spark, root).price_intervals


def flatten_product(spark: SparkSession, root: str) -> DataFrame:
    """The product snowflake resolved to one flat row per product."""
    return warehouse(spark, root).product_flat


def sales_star(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with the dimension labels reports use, one row per sale line."""
    return _star(spark, root)


# --- quality -----------------------------------------------------------------------------

def reconcile_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Control totals per source and year proving the fact kept every line."""
    return quality.reconcile_sales_load(warehouse(spark, root))


def sales_key_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing and orphan ids per source and key."""
    return quality.sales_key_quality(warehouse(spark, root))


def repeated_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines repeated identically in every column, kept as real sales."""
    s = SourceTables.from_parquet(spark, root)
    return quality.repeated_sale_lines(s.history_sales, s.current_bills)


def unknown_member_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of lines and amount per year on an unknown customer, seller or product."""
    return quality.unknown_member_share(warehouse(spark, root).fact_sales)


def late_bills_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How late bills reach the replica, per billing month, to size a stream's lateness."""
    return quality.late_bills_by_month(SourceTables.from_parquet(spark, root).current_bills)


def stock_entries_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Inbound entries and units per month and product."""
    return stock.stock_entries_monthly(warehouse(spark, root).fact_stock)


def stock_entries_by_depot_month(spark: SparkSession, root: str) -> DataFrame:
    """Inbound entries, units and products per depot and month."""
    return stock.stock_entries_by_depot_month(warehouse(spark, root).fact_stock)


def stock_entries_by_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Inbound entries, units and products per category and year."""
    wh = warehouse(spark, root)
    return stock.stock_entries_by_category_year(wh.fact_stock, wh.product_flat)


# --- reports -------------------------------------------------------------------------------

def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, amount and liters for every month of the sales period."""
    return reports.monthly_sales(_product_star(spark, root))


def quarterly_sales_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """Sales per quarter for retail, wholesale and unknown customers."""
    return reports.quarterly_sales_by_customer_type(_star(spark, root))


def yearly_region_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Liters and amount each region bought of each category per year."""
    return reports.yearly_region_category_sales(_star(spark, root))


def liters_vs_units(spark: SparkSession, root: str) -> DataFrame:
    """Monthly liters against units, and liters per unit."""
    return reports.liters_vs_units(_product_star(spark, root))


def liters_units_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of monthly liters and monthly units."""
    return reports.liters_units_correlation(_product_star(spark, root))


def seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar month's mean amount over the mean of all months."""
    return reports.seasonality_index(_product_star(spark, root))


def seasonality_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal index of amount per category and calendar month."""
    return reports.seasonality_by_category(_product_star(spark, root))


def category_peak_months(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest seasonal month of each category."""
    return reports.category_peak_months(_product_star(spark, root))


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Sales per ISO weekday, read through the calendar."""
    wh = warehouse(spark, root)
    return reports.sales_by_weekday(wh.product_sales, wh.dim_date())


def presentation_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of units per volume and container in each year."""
    wh = warehouse(spark, root)
    return reports.presentation_mix(wh.product_sales, wh.product_flat)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active customers and units per active customer, monthly, by type."""
    return reports.customer_activity(_star(spark, root))


def yearly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline yearly figures and active customers, sellers and products."""
    return reports.yearly_kpis(_star(spark, root))


def slice_retail_category_period(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales of retail Energy Drink in 2008."""
    return reports.slice_retail_category_period(_star(spark, root))


def sales_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Sales per customer age group at the date of sale, per year."""
    return reports.sales_by_age_group(_star(spark, root))


def customer_type_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Retail, wholesale and unknown-type share of each region's amount."""
    return reports.customer_type_mix_by_region(_star(spark, root))


def retail_pareto_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of the retail amount held by the top fifth of retail customers."""
    return reports.retail_pareto_share(_star(spark, root))


def retail_pareto_curve(spark: SparkSession, root: str) -> DataFrame:
    """Each retail customer's position and the running share of amount."""
    return reports.retail_pareto_curve(_star(spark, root))


def sales_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Amount, units and sellers per salesperson gender."""
    return reports.sales_by_gender(_star(spark, root))


def sales_by_gender_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Amount per gender and salesperson age band, ranked within gender."""
    return reports.sales_by_gender_age_band(_star(spark, root))


def best_age_band_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """The best salesperson age band of each gender."""
    return reports.best_age_band_by_gender(_star(spark, root))


def sales_by_tenure_band(spark: SparkSession, root: str) -> DataFrame:
    """Sales per seniority band at the date of sale, ranked."""
    return reports.sales_by_tenure_band(_star(spark, root))


def seller_yearly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each salesperson's yearly amount, units, lines and customers."""
    return reports.seller_yearly_sales(_star(spark, root))


def promising_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The ten salespeople with the fastest growth in 2009 over 2008."""
    wh = warehouse(spark, root)
    return reports.promising_sellers(wh.sales_star, wh.dim_employee)


def seller_customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each salesperson's amount held by their top fifth of customers."""
    return reports.seller_customer_concentration(_star(spark, root))


def publish_management_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the warehouse, then compute and store the dashboard's reports from the stored tables alone."""
    folder = fresh_folder(spark, "warehouse")
    _load_warehouse(warehouse(spark, root), folder)
    return publish_reports(StoredWarehouse(spark, current_tables(spark, folder)), target or fresh_folder(spark, "reports"))


def region_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by liters sold."""
    return reports.region_ranking(_star(spark, root))


def state_ranking_within_region(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by amount within each region."""
    return reports.state_ranking_within_region(_star(spark, root))


def category_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of a region and its gap to the overall share."""
    return reports.category_mix_by_region(_star(spark, root))


def category_share_trend_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Each category's yearly share of a region's amount and its change."""
    return reports.category_share_trend_by_region(_star(spark, root))


def product_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue product's units, liters and amount, ranked."""
    wh = warehouse(spark, root)
    return reports.product_sales_ranking(wh.product_sales, wh.product_flat)


def discontinuation_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The two products selling least, relative to the catalogue median."""
    wh = warehouse(spark, root)
    return reports.discontinuation_candidates(wh.product_sales, wh.product_flat)


def top_products_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products by amount in each region."""
    wh = warehouse(spark, root)
    return reports.top_products_by_region(wh.sales_star, wh.dim_product)


def diet_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly diet against non-diet amount, shares and change."""
    return reports.diet_trend(_product_star(spark, root))


def container_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly unit trend of cans against bottles."""
    return reports.container_trend(_product_star(spark, root))


def category_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year amount change per category."""
    return reports.category_yoy_change(_product_star(spark, root))


def approx_active_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active customers per month and region (HyperLogLog)."""
    return reports.approx_active_customers_monthly(_star(spark, root))


def approx_line_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category."""
    return reports.approx_line_amount_quantiles(_product_star(spark, root))


def forecast_total_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly amount forecast to March 2011 with a 95% interval."""
    return reports.forecast_total_sales(_product_star(spark, root))


def forecast_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The same forecast for every category in one job."""
    return reports.forecast_by_category(_product_star(spark, root))


def forecast_by_region_category(spark: SparkSession, root: str) -> DataFrame:
    """The same forecast for every region and category pair in one job."""
    return reports.forecast_by_region_category(_star(spark, root))


def forecast_seasonal_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal forecast per category with the season length found in the data."""
    return reports.forecast_seasonal_by_category(_product_star(spark, root))


def bottom_products_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The three products with the fewest units in each region."""
    wh = warehouse(spark, root)
    return reports.bottom_products_by_region(wh.sales_star, wh.product_flat)


# --- analyses ---------------------------------------------------------------------------

def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Write and return totals for every way to split sales by year, region, category and customer type."""
    return _written(spark, "sales_cube", analysis.sales_cube(_star(spark, root)))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Each quarter's new customers followed through every later quarter."""
    return analysis.customer_retention(_star(spark, root))


def sales_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each product's change in amount from 2008 to 2009 by volume, mix and price."""
    return analysis.sales_change_drivers(_product_star(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the monthly forecast on months already known, per category and horizon."""
    return analysis.forecast_accuracy(_product_star(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products found in the same order, with support, confidence and lift."""
    wh = warehouse(spark, root)
    return analysis.products_bought_together(wh.raw_sale_lines, wh.dim_product)


def build_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the periods in which each customer kept type and region."""
    wh = warehouse(spark, root)
    return _written(spark, "customer_history", history.customer_history(wh.valid_customer_docs, wh.sources.geo_areas))


def sales_by_region_as_sold(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales by the customers' region and type on the sale date, beside today's."""
    wh = warehouse(spark, root)
    return history.sales_by_region_as_sold(
        wh.resolved_sales, history.customer_history(wh.valid_customer_docs, wh.sources.geo_areas))


def cleaned_values_audit(spark: SparkSession, root: str) -> DataFrame:
    """Values that cleaning kept, changed, discarded or found missing, per source column."""
    return quality.cleaned_values_audit(warehouse(spark, root))


def seller_handover(spark: SparkSession, root: str) -> DataFrame:
    """Who took over the regular customers of each travelling salesperson after their last sale."""
    return find_handover(warehouse(spark, root).resolve(history_lines(read_source(spark, root, "field_sales"))))


def forecast_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal forecasts to the first quarter of 2011 for regions, categories, their pairs and the total that add up."""
    return trends.forecast_reconciled(_star(spark, root))


def share_trend_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether diet drinks, containers, categories and products really gain or lose share of units."""
    return trends.share_trend_test(_product_star(spark, root))
