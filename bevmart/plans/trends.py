"""Forecasts that add up over regions and categories, and tests for trends in the mix of products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bevmart.operators.keys import UNKNOWN_KEY
from bevmart.operators.reconcile import reconcile
from bevmart.operators.series import monthly_series
from bevmart.operators.trend import trend_test
from bevmart.plans.reports import PERIOD_END, PERIOD_START, amount_series, dated
from bevmart.runtime import ship_package


def forecast_reconciled(star: DataFrame, horizon: int = 15, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Seasonal monthly forecasts for regions, categories, their pairs and the total, which add up.

    Each series is forecast by itself: the mean of its last 12 months times the
    seasonal index of the month. ``forecast`` is the closest set of values in
    which regions, categories and the total are sums of their pairs. The
    period from ``start`` to ``end`` must be whole years. A label is NULL where a
    series covers all of them.
    """
    pairs = amount_series(star, ["region", "category"], start, end)
    levels = F.array(*[F.struct(r.alias("region"), c.alias("category")) for r in (F.col("region"), F.lit(None).cast("string"))
                       for c in (F.col("category"), F.lit(None).cast("string"))])
    # A few series of a few dozen months each: the sale lines are summed already.
    monthly = pairs.select(F.explode(levels).alias("of"), F.posexplode("values").alias("place", "amount")).groupBy("of.region", "of.category", "place").agg(
        F.sum("amount").cast("double").alias("amount"))
    series = monthly.groupBy("region", "category").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "amount"))), lambda x: x["amount"]).alias("values"))
    mean = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size(values)
    of_month = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda m: mean(F.filter("values", lambda _, i: i % 12 == m)))
    forecasts = series.select("region", "category", of_month.alias("seasons"), mean(F.slice("values", -12, 12)).alias("level"),
                              F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead"))
    overall = mean(F.col("seasons"))
    base = F.when(overall != 0, F.element_at("seasons", F.col("ahead") % 12 + 1) / overall * F.col("level")).otherwise(0.0)
    forecasts = forecasts.select("region", "category", F.add_months(F.trunc(F.lit(end).cast("date"), "month"), F.col("ahead") + 1).alias("month"),
                                 base.alias("base_forecast"))
    small = lambda c: F.when(F.abs(c) >= 0.01, F.col(c)).otherwise(0.0).alias(c)
    return reconcile(forecasts, ["region", "category"], "month", "base_forecast", "forecast").select(
        "region", "category", "month", small("base_forecast"), small("forecast"))


def share_trend_test(star: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Whether diet drinks, containers, categories and products gain or lose share of units.

    The share of each month is compared with the same month of other years (see
    ``operators.trend``); the period must be whole years. Lines of unknown
    products don't count.
    """
    ship_package(star.sparkSession)
    inside = F.col("month").between(F.trunc(F.lit(start).cast("date"), "month"), F.lit(end).cast("date"))
    units = dated(star).where(inside & (F.col("product_key") != UNKNOWN_KEY)).groupBy(
        "month", "is_diet", "container", "category", "product_key").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    attributes = {"diet": "is_diet", "container": "container", "category": "category", "product": "product_key"}
    rows = units.select("month", "units", F.inline(F.array(
        F.struct(F.lit("all").alias("attribute"), F.lit("all").alias("value")),
        *[F.struct(F.lit(name).alias("attribute"), F.col(c).cast("string").alias("value")) for name, c in attributes.items()])))
    series = monthly_series(rows.where(F.col("value").isNotNull()), ["attribute", "value"], "month", "units", start, end)
    whole = F.broadcast(series.where(F.col("attribute") == "all").select(F.col("values").alias("total")))  # one row
    shares = series.where(F.col("attribute") != "all").join(whole, F.size("values") == F.size("total")).select(
        "attribute", "value", F.zip_with("values", "total", lambda a, b: F.when(b != 0, a.cast("double") / b).otherwise(0.0)).alias("shares"))
    return shares.select("attribute", "value", F.inline(F.array(trend_test("shares"))))
