"""Management reports over the sales star.

Each report takes the star (one wide row per sale line, see
``facts.sales_star``) and parameters, and returns a DataFrame. Every report
aggregates first (partial aggregation on the map side, one shuffle on the
report's grouping keys) and only then ranks, shares or compares the few
aggregated rows. Labels are never NULL in the star: an unknown customer,
seller or product shows as ``Unknown``. Breakdowns keep the ``Unknown``
group; rankings and distinct counts of customers, sellers or products leave
it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.functions.dates import quarter_start
from bevmart.functions.labels import EMPLOYEE_AGE_BANDS, TENURE_BANDS, UNKNOWN, band_label, band_order
from bevmart.operators.forecast import Z_95, ses_forecast
from bevmart.operators.keys import UNKNOWN_KEY
from bevmart.operators.seasonal import seasonal_forecast
from bevmart.operators.series import explode_series, month_spine, monthly_series
from bevmart.operators.windows import (
    period_change,
    rank_within,
    ratio,
    running_totals,
    share_of_total,
    top_k,
)
from bevmart.runtime import reference_table

# The sales period of the warehouse: complete months from the first sale of
# the older system to the last of the current one.
PERIOD_START = "2006-01-01"
PERIOD_END = "2009-12-31"
YEARS = [2006, 2007, 2008, 2009]


# --- shared pieces ---------------------------------------------------------------

def _sum0(c: str | Column, t: str) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(t)


def _known(c: str) -> Column:
    """The key, or NULL for the unknown member, for distinct counts."""
    return F.when(F.col(c) != UNKNOWN_KEY, F.col(c))


def _distinct_known(c: str) -> Column:
    return F.count_distinct(_known(c))


def dated(star: DataFrame) -> DataFrame:
    return star.where(F.col("sale_date").isNotNull())


def _measures(sales: DataFrame) -> list[Column]:
    """Lines and sums; rows that stand for several lines have their number in a column ``lines``."""
    return [
        (_sum0("lines", "bigint") if "lines" in sales.columns else F.count(F.lit(1))).alias("lines"),
        _sum0("quantity", "bigint").alias("units"),
        _sum0("amount", "decimal(38,2)").alias("amount"),
        _sum0("liters", "decimal(38,3)").alias("liters"),
    ]


def _zero_filled(spine: DataFrame, agg: DataFrame, on: list[str], zero_cols: dict[str, str]) -> DataFrame:
    """Left join a small generated spine to aggregated rows, 0 where missing.

    ``agg`` holds at most one row per spine key (months, years, categories),
    so its size is bounded by the spine and it is broadcast.
    """
    joined = spine.join(F.broadcast(agg), on, "left")
    for name, t in zero_cols.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast(t))
    return joined


def _every_year(sales: DataFrame, keys: list[str], years: list[int]) -> DataFrame:
    """Amount of each group that has sales in each of ``years``, 0 without any, in one pass."""
    by_year = [F.struct(F.lit(y).alias("year"), _sum0(F.when(F.col("year") == y, F.col("amount")), "decimal(38,2)").alias("amount"))
               for y in years]
    return sales.groupBy(*keys).agg(F.array(*by_year).alias("__years")).select(*keys, F.inline("__years"))


# --- time ------------------------------------------------------------------------

def sales_over_time(star: DataFrame, grain: str = "month", by: list[str] | None = None) -> DataFrame:
    """Lines, units, amount and liters per period (``month``, ``quarter`` or
    ``year``) and any breakdown columns of the star; dated lines only."""
    period = F.trunc("sale_date", grain).alias("period_start")
    return dated(star).groupBy(period, *(by or [])).agg(*_measures(star))


def monthly_sales(star: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Lines, units, amount and liters per month, every month of the period,
    0 for a month without sales."""
    agg = dated(star).groupBy("month").agg(*_measures(star))
    spine = month_spine(star, start, end)
    out = _zero_filled(spine, agg, ["month"], {"lines": "bigint", "units": "bigint",
                                               "amount": "decimal(38,2)", "liters": "decimal(38,3)"})
    return out.select("month", "lines", "units", "amount", "liters")


def quarterly_sales_by_customer_type(star: DataFrame) -> DataFrame:
    """Units, amount, liters and known customers per quarter and customer type."""
    return dated(star).groupBy(quarter_start("sale_date").alias("quarter_start"), "customer_type").agg(
        _sum0("quantity", "bigint").alias("units"),
        _sum0("amount", "decimal(38,2)").alias("amount"),
        _sum0("liters", "decimal(38,3)").alias("liters"),
        _distinct_known("customer_key").alias("customers"),
    )


def yearly_region_category_sales(star: DataFrame) -> DataFrame:
    """Liters and amount each region bought of each category per year."""
    return dated(star).groupBy("year", "region", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity", "bigint").alias("units"),
        _sum0("liters", "decimal(38,3)").alias("liters"),
        _sum0("amount", "decimal(38,2)").alias("amount"),
    )


def liters_vs_units(star: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Monthly liters against units and liters per unit (over lines with known liters)."""
    agg = dated(star).groupBy("month").agg(
        _sum0("quantity", "bigint").alias("units"),
        _sum0("liters", "decimal(38,3)").alias("liters"),
        F.sum(F.when(F.col("liters").isNotNull(), F.col("quantity"))).alias("__units_with_liters"),
    )
    out = _zero_filled(month_spine(star, start, end), agg, ["month"],
                       {"units": "bigint", "liters": "decimal(38,3)"})
    return out.select("month", "units", "liters",
                      ratio(F.col("liters"), F.col("__units_with_liters")).alias("liters_per_unit"))


def liters_units_correlation(star: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Pearson correlation of monthly liters and monthly units."""
    m = liters_vs_units(star, start, end)
    c = F.corr(F.col("liters").cast("double"), F.col("units").cast("double"))
    return m.agg(F.count(F.lit(1)).cast("int").alias("months"), c.alias("c")).select(
        "months", F.when(~F.isnan("c"), F.col("c")).alias("correlation")
    )


def _seasonal_index(series_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and calendar month: mean monthly amount and its ratio to the
    mean of all months of the key."""
    per = series_rows.groupBy(*keys, F.month("month").alias("calendar_month")).agg(
        F.avg(F.col("value").cast("double")).alias("mean_amount")
    )
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    overall = F.avg("mean_amount").over(w)
    return per.select(*keys, F.col("calendar_month").cast("int").alias("calendar_month"), "mean_amount",
                      ratio(F.col("mean_amount"), overall).alias("seasonal_index"))


def seasonality_index(star: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Each calendar month's mean amount over the mean of all months."""
    rows = monthly_sales(star, start, end).select("month", F.col("amount").alias("value"))
    return _seasonal_index(rows, [])


def seasonality_by_category(star: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Seasonal index of amount per category and calendar month (gap-free series)."""
    series = monthly_series(dated(star).select("category", "month", F.coalesce("amount", F.lit(0)).alias("amount")),
                            ["category"], "month", "amount", start, end)
    return _seasonal_index(explode_series(series, ["category"]), ["category"])


def category_peak_months(star: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Calendar month with the highest and the lowest seasonal index per known
    category; ties go to the earlier month."""
    s = seasonality_by_category(star, start, end).where(
        (F.col("category") != UNKNOWN) & F.col("seasonal_index").isNotNull()
    )
    peak = F.max_by(F.struct("calendar_month", "seasonal_index"),
                    F.struct(F.col("seasonal_index"), -F.col("calendar_month")))
    low = F.min_by(F.struct("calendar_month", "seasonal_index"),
                   F.struct(F.col("seasonal_index"), F.col("calendar_month")))
    return s.groupBy("category").agg(peak.alias("p"), low.alias("l")).select(
        "category",
        F.col("p.calendar_month").alias("peak_month"),
        F.col("p.seasonal_index").alias("peak_index"),
        F.col("l.calendar_month").alias("low_month"),
        F.col("l.seasonal_index").alias("low_index"),
    )


def sales_by_weekday(star: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines, units, amount and selling days per ISO weekday, via the calendar.

    Lines are summed up to days first, so the calendar is joined to one row a day.
    """
    cal = reference_table(calendar.select(F.col("full_date").alias("sale_date"), "iso_weekday"))
    days = dated(star).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    agg = days.join(cal, "sale_date").groupBy("iso_weekday").agg(
        F.sum("lines").alias("lines"),
        _sum0("quantity", "bigint").alias("units"),
        _sum0("amount", "decimal(38,2)").alias("amount"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.select(F.col("iso_weekday").cast("int"), "lines", "units", "amount", "days",
                      ratio("amount", "days").alias("amount_per_day"))


def customer_activity(star: DataFrame) -> DataFrame:
    """Active customers and units per active customer each month, by type."""
    agg = dated(star).where(F.col("customer_key") != UNKNOWN_KEY).groupBy("month", "customer_type").agg(
        F.count_distinct("customer_key").alias("active_customers"),
        _sum0("quantity", "bigint").alias("units"),
    )
    return agg.withColumn("units_per_customer", ratio("units", "active_customers"))


def yearly_kpis(star: DataFrame) -> DataFrame:
    """Lines, units, liters, amount and active customers, sellers and products per year."""
    return dated(star).groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity", "bigint").alias("units"),
        _sum0("liters", "decimal(38,3)").alias("liters"),
        _sum0("amount", "decimal(38,2)").alias("amount"),
        _distinct_known("customer_key").alias("active_customers"),
        _distinct_known("employee_key").alias("active_sellers"),
        _distinct_known("product_key").alias("active_products"),
    )


def slice_sales(star: DataFrame, customer_type: str | None = None, category: str | None = None,
                start: str | None = None, end: str | None = None) -> DataFrame:
    """Restrict the star by customer type, category and an inclusive date period."""
    s = star
    if customer_type is not None:
        s = s.where(F.col("customer_type") == customer_type)
    if category is not None:
        s = s.where(F.col("category") == category)
    if start is not None:
        s = s.where(F.col("sale_date") >= F.lit(start).cast("date"))
    if end is not None:
        s = s.where(F.col("sale_date") <= F.lit(end).cast("date"))
    return s


def slice_retail_category_period(star: DataFrame, customer_type: str = "R", category: str = "Energy Drink",
                                 start: str = "2008-01-01", end: str = "2008-12-31") -> DataFrame:
    """Monthly lines, units, liters and amount for one customer type, one
    category and one period, every month of the period present."""
    agg = slice_sales(star, customer_type, category, start, end).groupBy("month").agg(*_measures(star))
    out = _zero_filled(month_spine(star, start, end), agg, ["month"],
                       {"lines": "bigint", "units": "bigint", "liters": "decimal(38,3)", "amount": "decimal(38,2)"})
    return out.select("month", "lines", "units", "liters", "amount")


# --- customers and age -------------------------------------------------------------

def sales_by_age_group(star: DataFrame) -> DataFrame:
    """Units and amount per year and customer age group at the date of sale."""
    agg = dated(star).groupBy("year", "age_group").agg(
        _sum0("quantity", "bigint").alias("units"),
        _sum0("amount", "decimal(38,2)").alias("amount"),
    )
    return share_of_total(agg, ["year"], "amount", "amount_share")


def customer_type_mix_by_region(star: DataFrame) -> DataFrame:
    """Retail, wholesale and unknown-type share of each region's amount."""
    agg = star.groupBy("region", "customer_type").agg(
        _sum0("amount", "decimal(38,2)").alias("amount"),
        _distinct_known("customer_key").alias("customers"),
    )
    return share_of_total(agg, ["region"], "amount", "region_share")


def retail_customer_amounts(star: DataFrame, customer_type: str = "R") -> DataFrame:
    """Amount per known customer of one type."""
    return (
        star.where((F.col("customer_type") == customer_type) & (F.col("customer_key") != UNKNOWN_KEY))
        .groupBy("customer_key")
        .agg(_sum0("amount", "decimal(38,2)").alias("amount"))
    )


def retail_pareto_curve(star: DataFrame, customer_type: str = "R") -> DataFrame:
    """Each retail customer's position by amount (ties by smaller key), running
    amount, running share of the retail amount and fraction of customers."""
    amounts = retail_customer_amounts(star, customer_type)
    ranked = running_totals(amounts, [F.col("amount").desc(), F.col("customer_key").asc()], "amount",
                            position="position", cumulative="cumulative_amount", totals=("__n", "__total"))
    return ranked.select(
        "customer_key",
        "amount",
        "position",
        "cumulative_amount",
        ratio("cumulative_amount", "__total").alias("cumulative_share"),
        ratio("position", "__n").alias("customer_fraction"),
    )


def retail_pareto_share(star: DataFrame, customer_type: str = "R", fraction: float = 0.2) -> DataFrame:
    """Share of the retail amount held by the top ceil(n * fraction) customers
    by amount (ties by smaller key)."""
    amounts = retail_customer_amounts(star, customer_type)
    ranked = running_totals(amounts, [F.col("amount").desc(), F.col("customer_key").asc()], "amount",
                            position="position", cumulative="cumulative_amount", totals=("__n", "__total"))
    cut = F.ceil(F.col("__n") * F.lit(fraction))
    # A global aggregate: exactly one row, also when there are no customers.
    summary = ranked.agg(
        F.coalesce(F.max("__n"), F.lit(0)).cast("bigint").alias("retail_customers"),
        F.coalesce(F.max(cut), F.lit(0)).cast("bigint").alias("top_customers"),
        F.coalesce(F.sum(F.when(F.col("position") <= cut, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
        .alias("top_amount"),
        F.coalesce(F.max("__total"), F.lit(0)).cast("decimal(38,2)").alias("retail_amount"),
    )
    return summary.withColumn("top_share", ratio("top_amount", "retail_amount"))


# --- sales force ----------------------------------------------------------------

def sales_by_gender(star: DataFrame) -> DataFrame:
    """Amount, units and sellers per salesperson gender, with its share."""
    agg = star.groupBy("gender").agg(
        _sum0("amount", "decimal(38,2)").alias("amount"),
        _sum0("quantity", "bigint").alias("units"),
        _distinct_known("employee_key").alias("sellers"),
    )
    return share_of_total(agg, [], "amount", "amount_share")


def sales_by_gender_age_band(star: DataFrame, bands=EMPLOYEE_AGE_BANDS) -> DataFrame:
    """Amount per gender and salesperson age band at the date of sale, ranked
    within each known gender over the known bands."""
    agg = star.groupBy("gender", band_label("employee_age", bands, UNKNOWN).alias("age_band")).agg(
        _sum0("amount", "decimal(38,2)").alias("amount")
    )
    known = (F.col("gender") != UNKNOWN) & (F.col("age_band") != UNKNOWN)
    w = Window.partitionBy("gender", known).orderBy(F.col("amount").desc())
    return agg.select("gender", "age_band", "amount",
                      F.when(known, F.rank().over(w)).cast("int").alias("rank"))


def best_age_band_by_gender(star: DataFrame, bands=EMPLOYEE_AGE_BANDS) -> DataFrame:
    """The best known age band per known gender (ties to the younger band) and
    its share of the gender's amount."""
    b = sales_by_gender_age_band(star, bands).where(F.col("gender") != UNKNOWN)
    totals = b.groupBy("gender").agg(F.sum("amount").alias("__total"))
    best = b.where(F.col("age_band") != UNKNOWN).groupBy("gender").agg(
        F.max_by(F.struct("age_band", "amount"),
                 F.struct(F.col("amount"), -band_order("age_band", bands))).alias("b")
    )
    return best.join(F.broadcast(totals), "gender").select(
        "gender",
        F.col("b.age_band").alias("best_band"),
        F.col("b.amount").alias("amount"),
        ratio(F.col("b.amount"), F.col("__total")).alias("gender_share"),
    )


def sales_by_tenure_band(star: DataFrame, bands=TENURE_BANDS) -> DataFrame:
    """Units and amount per seniority band at the date of sale, its share,
    and the rank of the known bands."""
    agg = star.groupBy(band_label("employee_tenure", bands, UNKNOWN).alias("tenure_band")).agg(
        _sum0("quantity", "bigint").alias("units"),
        _sum0("amount", "decimal(38,2)").alias("amount"),
    )
    agg = share_of_total(agg, [], "amount", "amount_share")
    known = F.col("tenure_band") != UNKNOWN
    w = Window.partitionBy(known).orderBy(F.col("amount").desc())
    return agg.select("tenure_band", "units", "amount", "amount_share",
                      F.when(known, F.rank().over(w)).cast("int").alias("rank"))


def seller_yearly_sales(star: DataFrame) -> DataFrame:
    """Per known salesperson and year: lines, units, amount, customers served."""
    return dated(star).where(F.col("employee_key") != UNKNOWN_KEY).groupBy("employee_key", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity", "bigint").alias("units"),
        _sum0("amount", "decimal(38,2)").alias("amount"),
        _distinct_known("customer_key").alias("customers"),
    )


def promising_sellers(star: DataFrame, employees: DataFrame, year: int = 2009, k: int = 10) -> DataFrame:
    """The k salespeople with the fastest growth in amount over the previous
    year (then amount, then key); sellers without a previous year come last."""
    s = star.where((F.col("employee_key") != UNKNOWN_KEY) & F.col("year").isin(year, year - 1))
    agg = s.groupBy("employee_key").agg(
        F.coalesce(F.sum(F.when(F.col("year") == year, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
        .alias("amount_current"),
        F.coalesce(F.sum(F.when(F.col("year") == year - 1, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
        .alias("amount_previous"),
        F.max(F.col("year") == year).alias("__active"),
    ).where(F.col("__active"))
    agg = agg.withColumn("growth", ratio("amount_current", "amount_previous") - 1)
    order = [F.col("growth").desc_nulls_last(), F.col("amount_current").desc(), F.col("employee_key").asc()]
    best = top_k(agg, order, k)
    names = employees.select(F.col("employee_key"), "name")
    return best.join(names, "employee_key", "left").select(
        "position", "employee_key", "name", "amount_previous", "amount_current", "growth"
    )


def seller_customer_concentration(star: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Share of each known salesperson's amount held by their top
    ceil(n * fraction) known customers by amount (ties by smaller key)."""
    by_customer = star.where((F.col("employee_key") != UNKNOWN_KEY) & (F.col("customer_key") != UNKNOWN_KEY)).groupBy(
        "employee_key", "customer_key").agg(_sum0("amount", "decimal(38,2)").alias("amount"))
    seller = Window.partitionBy("employee_key")
    ranked = by_customer.select(
        "employee_key", "amount",
        F.row_number().over(seller.orderBy(F.col("amount").desc(), F.col("customer_key").asc())).alias("__position"),
        F.ceil(F.count(F.lit(1)).over(seller) * F.lit(fraction)).alias("__top"),
    )
    result = ranked.groupBy("employee_key").agg(
        F.count(F.lit(1)).alias("customers"),
        F.max("__top").cast("bigint").alias("top_customers"),
        F.sum(F.when(F.col("__position") <= F.col("__top"), F.col("amount"))).cast("decimal(38,2)").alias("top_amount"),
        F.sum("amount").cast("decimal(38,2)").alias("seller_amount"),
    )
    return result.withColumn("top_share", ratio("top_amount", "seller_amount"))


# --- geography and products -----------------------------------------------------------

def region_ranking(star: DataFrame) -> DataFrame:
    """Known regions ranked by liters, with amount and units."""
    agg = star.where(F.col("region") != UNKNOWN).groupBy("region").agg(
        _sum0("liters", "decimal(38,3)").alias("liters"),
        _sum0("amount", "decimal(38,2)").alias("amount"),
        _sum0("quantity", "bigint").alias("units"),
    )
    return rank_within(agg, [], [F.col("liters").desc()])


def state_ranking_within_region(star: DataFrame) -> DataFrame:
    """States ranked by amount within each region."""
    agg = star.where((F.col("region") != UNKNOWN) & (F.col("state") != UNKNOWN)).groupBy("region", "state").agg(
        _sum0("amount", "decimal(38,2)").alias("amount"),
        _sum0("liters", "decimal(38,3)").alias("liters"),
    )
    return rank_within(agg, ["region"], [F.col("amount").desc()])


def category_mix_by_region(star: DataFrame) -> DataFrame:
    """Each category's share of a region's amount and its gap to the
    category's share of all sales."""
    agg = star.groupBy("region", "category").agg(_sum0("amount", "decimal(38,2)").alias("amount"))
    agg = share_of_total(agg, ["region"], "amount", "region_share")
    cat_amount = F.sum("amount").over(Window.partitionBy("category"))
    grand = F.sum("amount").over(Window.partitionBy(F.lit(0)))
    return agg.select("region", "category", "amount", "region_share",
                      ratio(cat_amount, grand).alias("overall_share")).withColumn(
        "share_gap", F.col("region_share") - F.col("overall_share"))


def category_share_trend_by_region(star: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """Each category's share of a region's yearly amount, every year of the
    period for every region and category pair with dated sales, and the
    change in share (in share points) from the previous year."""
    full = _every_year(dated(star), ["region", "category"], years)
    full = share_of_total(full, ["region", "year"], "amount", "share")
    prev = F.lag("share").over(Window.partitionBy("region", "category").orderBy("year"))
    return full.select("region", "category", F.col("year").cast("int"), "amount", "share",
                       (F.col("share") - prev).alias("share_change"))


def product_totals(star: DataFrame, products_flat: DataFrame) -> DataFrame:
    """Every catalogue product (not -1) with its units, liters and amount, 0 if unsold."""
    agg = star.where(F.col("product_key") != UNKNOWN_KEY).groupBy("product_key").agg(
        F.sum("quantity").alias("units"), F.sum("liters").alias("liters"), F.sum("amount").alias("amount")
    )
    catalogue = products_flat.where(F.col("product_key") != UNKNOWN_KEY).select("product_key", "name", "category")
    # One row per product at most: bounded by the catalogue.
    return catalogue.join(F.broadcast(agg), "product_key", "left").select(
        "product_key", "name", "category",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("liters", F.lit(0)).cast("decimal(38,3)").alias("liters"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )


def product_sales_ranking(star: DataFrame, products_flat: DataFrame) -> DataFrame:
    """Every catalogue product's units, liters and amount, ranked by amount."""
    return rank_within(product_totals(star, products_flat), [], [F.col("amount").desc()])


def discontinuation_candidates(star: DataFrame, products_flat: DataFrame, k: int = 2) -> DataFrame:
    """The k catalogue products with the fewest units (ties by smaller key),
    with their units relative to the catalogue's median."""
    totals = product_totals(star, products_flat)
    # The catalogue is a fixed-size reference table: one small window for the median.
    with_median = totals.withColumn(
        "__median", F.median(F.col("units").cast("double")).over(Window.partitionBy(F.lit(0)))
    )
    worst = top_k(with_median, [F.col("units").asc(), F.col("product_key").asc()], k)
    return worst.select(
        "position", "product_key", "name", "category", "units", "amount",
        ratio("units", "__median").alias("median_ratio"),
    )


def bottom_products_by_region(star: DataFrame, products_flat: DataFrame, k: int = 3) -> DataFrame:
    """The k catalogue products with the fewest units in each known region
    with sales of known products, unsold products counting 0 (ties by smaller
    key): where a product is weak.

    The region-by-product grid comes from pivoting the sold products by
    region, left-joining the whole catalogue on the product and unpivoting:
    the grid is bounded by the catalogue times the regions, and no join pairs
    rows without a key.
    """
    sold = star.where((F.col("region") != UNKNOWN) & (F.col("product_key") != UNKNOWN_KEY)).groupBy(
        "region", "product_key").agg(F.sum("quantity").alias("units"), F.sum("amount").alias("amount"))
    by_region = sold.groupBy("product_key").pivot("region").agg(F.first(F.struct("units", "amount")))
    regions = [c for c in by_region.columns if c != "product_key"]
    catalogue = products_flat.where(F.col("product_key") != UNKNOWN_KEY).select("product_key", "name", "category")
    grid = catalogue.join(F.broadcast(by_region), "product_key", "left").unpivot(
        ["product_key", "name", "category"], regions, "region", "__sold")
    full = grid.select(
        "region", "product_key", "name", "category",
        F.coalesce(F.col("__sold.units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("__sold.amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )
    worst = top_k(full, [F.col("units").asc(), F.col("product_key").asc()], k, by=["region"])
    return worst.select("region", "position", "product_key", "name", "category", "units", "amount")


def top_products_by_region(star: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling known products by amount in each known region."""
    agg = star.where((F.col("region") != UNKNOWN) & (F.col("product_key") != UNKNOWN_KEY)).groupBy(
        "region", "product_key").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
    best = top_k(agg, [F.col("amount").desc_nulls_last(), F.col("product_key").asc()], k, by=["region"])
    names = reference_table(products.select("product_key", "name"))
    return best.join(names, "product_key", "left").select("region", "position", "product_key", "name", "amount")


def presentation_mix(star: DataFrame, products_flat: DataFrame) -> DataFrame:
    """Share of units per presentation (volume and container) in each year."""
    pres = reference_table(products_flat.select("product_key", F.col("volume_cm3"),
                                                F.col("container").alias("__container")))
    agg = dated(star).select("year", "product_key", "quantity").join(pres, "product_key", "left").groupBy(
        "year", "volume_cm3", F.coalesce("__container", F.lit(UNKNOWN)).alias("container")
    ).agg(_sum0("quantity", "bigint").alias("units"))
    return share_of_total(agg, ["year"], "units", "unit_share")


def diet_trend(star: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """Yearly units and amount of diet against non-diet products, each
    group's share of the year and its change over the previous year."""
    agg = dated(star).where(F.col("is_diet").isNotNull()).groupBy("year", "is_diet").agg(
        _sum0("quantity", "bigint").alias("units"), _sum0("amount", "decimal(38,2)").alias("amount"))
    spine = star.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(y) for y in years])).alias("year")
    ).select("year", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_diet"))
    full = _zero_filled(spine, agg, ["year", "is_diet"], {"units": "bigint", "amount": "decimal(38,2)"})
    full = share_of_total(full, ["year"], "amount", "year_share")
    full = period_change(full, ["is_diet"], "year", "amount", "__prev", "change")
    return full.select(F.col("year").cast("int"), "is_diet", "units", "amount", "year_share", "change")


def container_trend(star: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Least-squares monthly trend of units sold in cans and in bottles."""
    rows = dated(star).where(F.col("container").isin("can", "bottle")).select("container", "month", "quantity")
    series = monthly_series(rows, ["container"], "month", "quantity", start, end)
    points = series.select("container", F.posexplode("values").alias("idx", "units"))
    agg = points.groupBy("container").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg(F.col("units").cast("double")).alias("mean_units"),
        F.regr_slope(F.col("units").cast("double"), F.col("idx").cast("double")).alias("slope"),
    )
    return agg.withColumn("relative_slope", ratio("slope", "mean_units"))


def category_yoy_change(star: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """Amount per category and year, with the previous year and the change."""
    full = _every_year(dated(star), ["category"], years)
    full = period_change(full, ["category"], "year", "amount", "previous_amount", "change")
    return full.select("category", F.col("year").cast("int"), "amount",
                       F.col("previous_amount").cast("decimal(38,2)"), "change")


# --- approximate ---------------------------------------------------------------------

def approx_active_customers_monthly(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct known customers per month and region."""
    return dated(star).where(F.col("customer_key") != UNKNOWN_KEY).groupBy("month", "region").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))


def approx_line_amount_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the line amount per category."""
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9], accuracy)
    return star.where(F.col("amount").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("__q")
    ).select("category", "lines", F.col("__q")[0].cast("double").alias("p50"),
             F.col("__q")[1].cast("double").alias("p90"))


# --- forecasts ---------------------------------------------------------------------------

def amount_series(star: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Monthly amounts of each group as a gap-free series."""
    rows = dated(star).select(*keys, "month", F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"))
    return monthly_series(rows, keys, "month", "amount", start, end)


def forecast_total_sales(star: DataFrame, alpha: float = 0.3, horizon: int = 15,
                         start: str = PERIOD_START, end: str = PERIOD_END, z: float = Z_95) -> DataFrame:
    """Monthly amount forecast with a 95% interval, ``horizon`` months ahead."""
    series = monthly_sales(star, start, end).agg(
        F.sort_array(F.collect_list(F.struct("month", "amount"))).alias("__s")
    ).select(F.col("__s.month").alias("months"), F.col("__s.amount").alias("values"))
    return ses_forecast(series, [], alpha, horizon, z)


def forecast_by_category(star: DataFrame, alpha: float = 0.3, horizon: int = 15,
                         start: str = PERIOD_START, end: str = PERIOD_END, z: float = Z_95) -> DataFrame:
    """One forecast per category label, all in one job."""
    return ses_forecast(amount_series(star, ["category"], start, end), ["category"], alpha, horizon, z)


def forecast_by_region_category(star: DataFrame, alpha: float = 0.3, horizon: int = 15,
                                start: str = PERIOD_START, end: str = PERIOD_END, z: float = Z_95) -> DataFrame:
    """One forecast per region and category pair, all in one job."""
    keys = ["region", "category"]
    return ses_forecast(amount_series(star, keys, start, end), keys, alpha, horizon, z)


def forecast_seasonal_by_category(star: DataFrame, horizon: int = 15,
                                  start: str = PERIOD_START, end: str = PERIOD_END, z: float = Z_95) -> DataFrame:
    """Seasonal forecast per category: additive Holt-Winters with the season
    length detected from each category's own series."""
    series = amount_series(star, ["category"], start, end)
    return seasonal_forecast(explode_series(series, ["category"]), ["category"], horizon=horizon, z=z)
