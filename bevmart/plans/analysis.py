"""Analyses that go beyond one grouping of the sales star: the cube of all
slices, customer cohorts, drivers of change, forecast accuracy and baskets.

As in the reports, sale lines are aggregated first; everything after that
works on rows bounded by customers, products or months.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.functions.dates import quarter_start
from bevmart.functions.labels import UNKNOWN
from bevmart.operators.forecast import Z_95, ses_forecast
from bevmart.operators.keys import UNKNOWN_KEY
from bevmart.operators.windows import ratio
from bevmart.plans.reports import PERIOD_END, PERIOD_START, amount_series
from bevmart.runtime import cut_lineage, reference_table

CUBE_ATTRIBUTES = ("year", "region", "category", "customer_type")


def _total(c: str, t: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(t)


def sales_cube(star: DataFrame, attributes: tuple[str, ...] = CUBE_ATTRIBUTES) -> DataFrame:
    """Totals for every way to split the sales by some of ``attributes``.

    An attribute that a row isn't split by is NULL. Lines are summed to one row
    for each customer and combination of labels. A customer's combinations are
    few, so they are brought together, and each way to split them counts the
    customer once. What is left to group has no customers any more.
    """
    measures = {"lines": "bigint", "units": "bigint", "liters": "decimal(38,3)", "amount": "decimal(38,2)"}
    labels = [F.coalesce(F.col(a).cast("string"), F.lit(UNKNOWN)).alias(a) for a in attributes]
    base = star.select(*labels, "customer_key", "quantity", "liters", "amount").groupBy(*attributes, "customer_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("liters").alias("liters"), F.sum("amount").alias("amount"))
    splits = [chosen for n in range(len(attributes) + 1) for chosen in combinations(attributes, n)]

    def split(row: Column, chosen: tuple[str, ...]) -> Column:
        return F.struct(*[(row[a] if a in chosen else F.lit(None).cast("string")).alias(a) for a in attributes])

    def entry(labels: Column, customers: int, row: Column | None = None) -> Column:
        return F.struct(labels.alias("labels"), F.lit(customers).alias("customers"), *[
            (F.lit(None) if row is None else row[m]).cast(t).alias(m) for m, t in measures.items()])

    by_customer = base.groupBy("customer_key").agg(F.collect_list(F.struct(*attributes, *measures)).alias("rows"))
    ways = F.array_distinct(F.flatten(F.transform("rows", lambda row: F.array(*[split(row, chosen) for chosen in splits]))))
    known = F.when(F.col("customer_key") != UNKNOWN_KEY, ways).otherwise(F.slice(ways, 1, 0))
    entries = by_customer.select(F.inline(F.concat(
        F.transform(known, lambda way: entry(way, 1)), F.transform("rows", lambda row: entry(split(row, attributes), 0, row)))))
    sums = entries.groupBy("labels", (F.col("customers") > 0).alias("counted")).agg(
        F.sum("customers").alias("customers"), *[F.sum(m).alias(m) for m in measures])
    ways = F.when(F.col("counted"), F.array("labels")).otherwise(F.array(*[split(F.col("labels"), chosen) for chosen in splits]))
    return sums.select(F.explode(ways).alias("way"), "customers", *measures).groupBy("way").agg(
        *[_total(m, t).alias(m) for m, t in measures.items()], F.sum("customers").cast("bigint").alias("customers"),
    ).select("way.*", *measures, "customers")


def customer_retention(star: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Each quarter's new customers followed through every later quarter.

    A customer belongs to the first quarter of the period with a sale to them.
    Quarters in which none of a cohort bought anything have a row too.
    """
    inside = F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    active = star.where(inside & (F.col("customer_key") != UNKNOWN_KEY)).groupBy(
        "customer_key", quarter_start("sale_date").alias("quarter")).agg(F.sum("amount").alias("amount"))
    cohort = F.min("quarter").over(Window.partitionBy("customer_key")).alias("cohort_quarter")
    cells = active.select(cohort, "quarter", "amount").groupBy("cohort_quarter", "quarter").agg(
        F.count(F.lit(1)).alias("customers"), _total("amount", "decimal(38,2)").alias("amount"))
    # At most one entry for each quarter of the period.
    found = cells.groupBy("cohort_quarter").agg(
        F.map_from_entries(F.collect_list(F.struct("quarter", F.struct("customers", "amount")))).alias("found"))
    quarters = F.sequence("cohort_quarter", quarter_start(F.lit(end).cast("date")), F.expr("INTERVAL 3 MONTH"))
    rows = found.select("cohort_quarter", "found", F.posexplode(quarters).alias("quarters_since", "quarter"))
    cell = F.try_element_at("found", F.col("quarter"))
    return rows.select(
        "cohort_quarter", "quarters_since",
        F.col("found")[F.col("cohort_quarter")]["customers"].alias("cohort_customers"),
        F.coalesce(cell["customers"], F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce(cell["amount"], F.lit(0)).cast("decimal(38,2)").alias("amount"),
    ).select("cohort_quarter", "quarters_since", "cohort_customers", "active_customers",
             ratio("active_customers", "cohort_customers").alias("retention"), "amount")


def sales_change_drivers(star: DataFrame, before: int = 2008, after: int = 2009) -> DataFrame:
    """Each known product's change in amount between two years, split into the
    effects of overall volume, of the product's share in it, and of its price.

    Lines without an amount are left out. Effects under a cent are given as 0.
    """
    rows = star.where(F.col("year").isin(before, after) & F.col("amount").isNotNull() & (F.col("product_key") != UNKNOWN_KEY))

    def of(year: int, c: str, t: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col(c))), F.lit(0)).cast(t)

    totals = rows.groupBy("product_key").agg(
        of(before, "quantity", "bigint").alias("units_before"), of(after, "quantity", "bigint").alias("units_after"),
        of(before, "amount", "decimal(38,2)").alias("amount_before"), of(after, "amount", "decimal(38,2)").alias("amount_after"))
    catalogue = Window.partitionBy(F.lit(0))  # one row for each product
    u0, u1 = F.sum("units_before").over(catalogue), F.sum("units_after").over(catalogue)
    a0, a1 = F.col("amount_before").cast("double"), F.col("amount_after").cast("double")
    n0, n1 = F.col("units_before"), F.col("units_after")
    effects = totals.select(
        "*",
        (F.col("amount_after") - F.col("amount_before")).cast("decimal(38,2)").alias("change"),
        F.coalesce(a0 * (ratio(u1, u0) - 1), F.lit(0.0)).alias("volume"),
        F.when((n0 > 0) & (n1 > 0), (ratio(a1, n1) - ratio(a0, n0)) * n1).otherwise(0.0).alias("price"),
    ).withColumn("mix", F.col("change").cast("double") - F.col("volume") - F.col("price"))
    return effects.select(
        *totals.columns, "change",
        *[F.when(F.abs(e) >= 0.01, F.col(e)).otherwise(0.0).alias(f"{e}_effect") for e in ("volume", "mix", "price")])


def forecast_accuracy(star: DataFrame, alpha: float = 0.3, horizon: int = 15, shortest: int = 24,
                      start: str = PERIOD_START, end: str = PERIOD_END, z: float = Z_95) -> DataFrame:
    """How the monthly forecast per category would have done on known months.

    The forecast is made anew from each beginning of a category's series that
    has ``shortest`` months or more, and compared with the months after it.
    """
    series = amount_series(star, ["category"], start, end)
    n = F.size("values")
    beginnings = series.where(n > shortest).select(
        "category", F.col("months").alias("all_months"), F.col("values").alias("actual"),
        F.explode(F.sequence(F.lit(shortest), n - 1)).alias("known"),
    ).select("category", "actual", "known", F.slice("all_months", F.lit(1), F.col("known")).alias("months"),
             F.slice("actual", F.lit(1), F.col("known")).alias("values"))
    forecasts = ses_forecast(beginnings, ["category", "actual", "known"], alpha, horizon, z)
    month = F.col("known") + F.col("horizon")
    compared = forecasts.where(month <= F.size("actual")).select(
        "category", "horizon", "forecast", "lower", "upper", F.element_at("actual", month).cast("double").alias("amount"))
    error = F.col("forecast") - F.col("amount")
    return compared.groupBy("category", "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        ratio(F.sum(F.abs(error)), F.sum(F.abs("amount"))).alias("relative_error"),
        F.avg(F.col("amount").between(F.col("lower"), F.col("upper")).cast("double")).alias("coverage"),
    )


def products_bought_together(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of catalogue products found in one order, with support, confidence and lift.

    Each order becomes its sorted set of products, and equal sets are counted
    before pairs are made, so pairs grow with the different baskets and no set
    is larger than the catalogue.
    """
    known = reference_table(products.where(F.col("product_key") != UNKNOWN_KEY).select(F.col("product_key").alias("product_id")))
    baskets = lines.join(known, "product_id", "left_semi").groupBy("source_system", "order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("basket")).groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))
    # Each product with itself and with every later one; the pair of NULLs counts all orders.
    pairs = F.flatten(F.transform("basket", lambda a, i: F.transform(
        F.slice("basket", i + 1, F.size("basket")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    nothing = F.lit(None).cast("bigint")
    whole = F.array(F.struct(nothing.alias("a"), nothing.alias("b")))
    counts = cut_lineage(baskets.select(F.explode(F.concat(whole, pairs)).alias("pair"), "orders").groupBy("pair.a", "pair.b").agg(
        F.sum("orders").alias("orders")))
    # One row for each product, and the one for all orders.
    single = counts.where(F.col("a").isNull() | (F.col("a") == F.col("b"))).select(
        "a", "orders", F.max(F.when(F.col("a").isNull(), F.col("orders"))).over(Window.partitionBy(F.lit(0))).alias("n"))
    of_a = reference_table(single.select(F.col("a").alias("product_a"), F.col("orders").alias("orders_a"), "n"))
    of_b = reference_table(single.select(F.col("a").alias("product_b"), F.col("orders").alias("orders_b")))
    found = counts.where(F.col("a") < F.col("b")).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("orders").alias("orders_both"))
    both = F.col("orders_both").cast("double")
    return found.join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a", "product_b", "orders_a", "orders_b", "orders_both",
        (both / F.col("n")).alias("support"),
        (both / F.col("orders_a")).alias("confidence_ab"),
        (both / F.col("orders_b")).alias("confidence_ba"),
        (both * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
