"""Reports against rows worked out by hand; forecasts, estimates and the Pareto view have tests of their own.

The sales are made up for the test: repeated days, a line without a date, one
without a price, unknown customers, sellers and products, a product that
nobody bought, and ties.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from bevmart.plans import reports
from bevmart.plans.dimensions import dim_date

D = dt.date

# Key: customer type, region, state, age group.
CUSTOMERS = {1: ("R", "West", "Oregon", "20-39"), 2: ("W", "West", "Nevada", "51-65"), 3: ("R", "South", "Texas", "20-39"),
             -1: ("Unknown", "Unknown", "Unknown", "Unknown")}
# Key: gender, age and completed years of service.
SELLERS = {1: ("F", 33, 3), 2: ("M", 49, 7), 3: ("F", 41, 5), -1: ("Unknown", None, None)}
# Key: category, container, whether it is a diet product.
PRODUCTS = {10: ("Beer", "can", False), 20: ("Cola", "bottle", True), -1: ("Unknown", "Unknown", None)}
# Date, customer, seller, product, quantity, amount, liters.
LINES = [
    (D(2008, 1, 15), 1, 1, 10, 10, 10, 5),
    (D(2008, 2, 10), 2, 2, 20, 20, 40, 40),
    (D(2009, 1, 5), 1, 1, 20, 10, 30, 20),
    (D(2009, 1, 5), 3, 3, 10, 6, 5, 3),
    (D(2009, 3, 1), -1, -1, 10, 2, 5, 1),
    (D(2009, 12, 31), 2, 2, -1, 4, None, None),
    (None, 3, 2, 10, 2, 10, 1),
]
SCHEMA = """sale_date date, month date, year int, customer_key long, customer_type string, region string, state string,
    age_group string, employee_key long, gender string, employee_age int, employee_tenure int, product_key long,
    category string, container string, is_diet boolean, quantity long, amount decimal(18,2), liters decimal(18,3)"""


def _wide(day, customer, seller, product, quantity, amount, liters):
    kind, region, state, age_group = CUSTOMERS[customer]
    gender, age, tenure = SELLERS[seller]
    if day is None:  # ages are those on the date of sale
        age_group, age, tenure = "Unknown", None, None
    number = lambda x: None if x is None else Decimal(x)
    return (day, day and day.replace(day=1), day and day.year, customer, kind, region, state, age_group, seller, gender, age, tenure,
            product, *PRODUCTS[product], quantity, number(amount), number(liters))


@pytest.fixture(scope="module")
def star(spark):
    return spark.createDataFrame([_wide(*line) for line in LINES], SCHEMA)


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [(10, "Pils", "Beer", 500, "can"), (20, "Diet Cola", "Cola", 2000, "bottle"), (30, "Cola", "Cola", 330, "can"),
            (-1, "Unknown", None, None, None)]
    return spark.createDataFrame(rows, "product_key long, name string, category string, volume_cm3 int, container string")


def ordered(rows) -> list[tuple]:
    short = lambda v: round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(map(short, row)) for row in rows), key=lambda row: [(v is None, v) for v in row])


SPRING = ("2009-01-01", "2009-03-31")
BOTH_YEARS = ("2008-01-01", "2009-12-31")
JAN, FEB, MAR = D(2009, 1, 1), D(2009, 2, 1), D(2009, 3, 1)

# Report, its parameters, and its rows.
BY_STAR = [
    (reports.monthly_sales, SPRING, [(JAN, 2, 16, 35, 23), (FEB, 0, 0, 0, 0), (MAR, 1, 2, 5, 1)]),
    (reports.quarterly_sales_by_customer_type, (), [
        (D(2008, 1, 1), "R", 10, 10, 5, 1), (D(2008, 1, 1), "W", 20, 40, 40, 1), (JAN, "R", 16, 35, 23, 2),
        (JAN, "Unknown", 2, 5, 1, 0), (D(2009, 10, 1), "W", 4, 0, 0, 1)]),
    (reports.yearly_region_category_sales, (), [
        (2008, "West", "Beer", 1, 10, 5, 10), (2008, "West", "Cola", 1, 20, 40, 40), (2009, "West", "Cola", 1, 10, 20, 30),
        (2009, "South", "Beer", 1, 6, 3, 5), (2009, "Unknown", "Beer", 1, 2, 1, 5), (2009, "West", "Unknown", 1, 4, 0, 0)]),
    (reports.liters_vs_units, SPRING, [(JAN, 16, 23, 23 / 16), (FEB, 0, 0, None), (MAR, 2, 1, 0.5)]),
    (reports.liters_units_correlation, SPRING, [(3, 226 / math.sqrt(338 * 152))]),
    (reports.seasonality_index, BOTH_YEARS, [
        (1, 22.5, 6.0), (2, 20.0, 16 / 3), (3, 2.5, 2 / 3), *((m, 0.0, 0.0) for m in range(4, 13))]),
    (reports.category_peak_months, BOTH_YEARS, [("Beer", 1, 9.0, 2, 0.0), ("Cola", 2, 48 / 7, 3, 0.0)]),
    (reports.customer_activity, (), [
        (D(2008, 1, 1), "R", 1, 10, 10.0), (D(2008, 2, 1), "W", 1, 20, 20.0), (JAN, "R", 2, 16, 8.0), (D(2009, 12, 1), "W", 1, 4, 4.0)]),
    (reports.yearly_kpis, (), [(2008, 2, 30, 45, 50, 2, 2, 2), (2009, 4, 22, 24, 40, 3, 3, 2)]),
    (reports.slice_retail_category_period, ("R", "Beer", "2009-01-01", "2009-02-28"), [(JAN, 1, 6, 3, 5), (FEB, 0, 0, 0, 0)]),
    (reports.sales_by_age_group, (), [
        (2008, "20-39", 10, 10, 0.2), (2008, "51-65", 20, 40, 0.8), (2009, "20-39", 16, 35, 0.875), (2009, "51-65", 4, 0, 0.0),
        (2009, "Unknown", 2, 5, 0.125)]),
    (reports.customer_type_mix_by_region, (), [
        ("West", "R", 40, 1, 0.5), ("West", "W", 40, 1, 0.5), ("South", "R", 15, 1, 1.0), ("Unknown", "Unknown", 5, 0, 1.0)]),
    (reports.sales_by_gender, (), [("F", 45, 26, 2, 0.45), ("M", 50, 26, 1, 0.5), ("Unknown", 5, 2, 0, 0.05)]),
    (reports.sales_by_gender_age_band, (), [
        ("F", "<34", 40, 1), ("F", "41-48", 5, 2), ("M", "49+", 40, 1), ("M", "Unknown", 10, None), ("Unknown", "Unknown", 5, None)]),
    (reports.best_age_band_by_gender, (), [("F", "<34", 40, 40 / 45), ("M", "49+", 40, 0.8)]),
    (reports.sales_by_tenure_band, (), [
        ("0-3", 20, 40, 0.4, 1), ("7+", 24, 40, 0.4, 1), ("4-6", 6, 5, 0.05, 3), ("Unknown", 4, 15, 0.15, None)]),
    (reports.seller_yearly_sales, (), [
        (1, 2008, 1, 10, 10, 1), (1, 2009, 1, 10, 30, 1), (2, 2008, 1, 20, 40, 1), (2, 2009, 1, 4, 0, 1), (3, 2009, 1, 6, 5, 1)]),
    (reports.region_ranking, (), [("West", 65, 80, 44, 1), ("South", 4, 15, 8, 2)]),
    (reports.state_ranking_within_region, (), [("West", "Oregon", 40, 25, 1), ("West", "Nevada", 40, 40, 1), ("South", "Texas", 15, 4, 1)]),
    (reports.category_mix_by_region, (), [
        ("West", "Beer", 10, 0.125, 0.3, -0.175), ("West", "Cola", 70, 0.875, 0.7, 0.175), ("West", "Unknown", 0, 0.0, 0.0, 0.0),
        ("South", "Beer", 15, 1.0, 0.3, 0.7), ("Unknown", "Beer", 5, 1.0, 0.3, 0.7)]),
    (reports.category_share_trend_by_region, ([2008, 2009],), [
        ("West", "Beer", 2008, 10, 0.2, None), ("West", "Beer", 2009, 0, 0.0, -0.2), ("West", "Cola", 2008, 40, 0.8, None),
        ("West", "Cola", 2009, 30, 1.0, 0.2), ("West", "Unknown", 2008, 0, 0.0, None), ("West", "Unknown", 2009, 0, 0.0, 0.0),
        ("South", "Beer", 2008, 0, None, None), ("South", "Beer", 2009, 5, 1.0, None),
        ("Unknown", "Beer", 2008, 0, None, None), ("Unknown", "Beer", 2009, 5, 1.0, None)]),
    (reports.diet_trend, ([2008, 2009],), [
        (2008, False, 10, 10, 0.2, None), (2008, True, 20, 40, 0.8, None), (2009, False, 8, 10, 0.25, 0.0), (2009, True, 10, 30, 0.75, -0.25)]),
    (reports.container_trend, SPRING, [("can", 3, 8 / 3, -2.0, -0.75), ("bottle", 3, 10 / 3, -5.0, -1.5)]),
    (reports.category_yoy_change, ([2008, 2009],), [
        ("Beer", 2008, 10, None, None), ("Beer", 2009, 10, 10, 0.0), ("Cola", 2008, 40, None, None), ("Cola", 2009, 30, 40, -0.25),
        ("Unknown", 2008, 0, None, None), ("Unknown", 2009, 0, 0, None)]),
]

BY_CATALOGUE = [
    (reports.presentation_mix, {}, [
        (2008, 500, "can", 10, 1 / 3), (2008, 2000, "bottle", 20, 2 / 3), (2009, 500, "can", 8, 8 / 22),
        (2009, 2000, "bottle", 10, 10 / 22), (2009, None, "Unknown", 4, 4 / 22)]),
    (reports.product_sales_ranking, {}, [
        (20, "Diet Cola", "Cola", 30, 60, 70, 1), (10, "Pils", "Beer", 20, 10, 30, 2), (30, "Cola", "Cola", 0, 0, 0, 3)]),
    (reports.discontinuation_candidates, {}, [(1, 30, "Cola", "Cola", 0, 0, 0.0), (2, 10, "Pils", "Beer", 20, 30, 1.0)]),
    (reports.bottom_products_by_region, {"k": 1}, [("South", 1, 20, "Diet Cola", "Cola", 0, 0), ("West", 1, 30, "Cola", "Cola", 0, 0)]),
    (reports.top_products_by_region, {"k": 1}, [("South", 1, 10, "Pils", 15), ("West", 1, 20, "Diet Cola", 70)]),
]


@pytest.mark.parametrize("report, parameters, expected", BY_STAR, ids=[r.__name__ for r, *_ in BY_STAR])
def test_report(star, report, parameters, expected):
    assert ordered(report(star, *parameters).collect()) == ordered(expected)


@pytest.mark.parametrize("report, parameters, expected", BY_CATALOGUE, ids=[r.__name__ for r, *_ in BY_CATALOGUE])
def test_catalogue_report(star, catalogue, report, parameters, expected):
    assert ordered(report(star, catalogue, **parameters).collect()) == ordered(expected)


def test_weekdays_count_a_day_once(spark, star):
    found = reports.sales_by_weekday(star, dim_date(spark, "2008-01-01", "2009-12-31")).collect()
    assert ordered(found) == [(1, 2, 16, 35, 1, 35.0), (2, 1, 10, 10, 1, 10.0), (4, 1, 4, 0, 1, 0.0), (7, 2, 22, 45, 2, 22.5)]


def test_sellers_without_a_previous_year_come_last(spark, star):
    names = spark.createDataFrame([(1, "Ann"), (2, "Bob"), (3, "Eve")], "employee_key long, name string")
    found = reports.promising_sellers(star, names).collect()
    assert ordered(found) == [(1, 1, "Ann", 10, 30, 2.0), (2, 2, "Bob", 40, 0, -1.0), (3, 3, "Eve", 0, 5, None)]
