"""Analyses against rows worked out by hand, over sales made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bevmart.plans import analysis

D = dt.date


def test_cube_counts_customers_once_for_each_split(spark):
    star = spark.createDataFrame(
        [(2008, "West", "Beer", "R", 1, 2, None, Decimal(3)), (2008, "West", "Cola", "R", 1, 1, None, Decimal(1)),
         (None, "Unknown", "Beer", "Unknown", -1, None, None, None)],
        "year int, region string, category string, customer_type string, customer_key long, quantity long, "
        "liters decimal(18,3), amount decimal(18,2)")
    found = {tuple(r)[:4]: (r.lines, r.units, r.amount, r.customers) for r in analysis.sales_cube(star).collect()}
    assert found[None, None, None, None] == (3, 3, 4, 1)
    assert found["Unknown", None, None, None] == (1, 0, 0, 0)
    assert found[None, None, "Beer", None] == (2, 2, 3, 1)
    assert len(found) == 1 + 2 + 2 + 2 + 2 + 2 + 3 + 2 + 3 + 2 + 3 + 3 + 2 + 3 + 3 + 3


def test_cohorts_have_rows_for_quarters_without_sales(spark):
    star = spark.createDataFrame(
        [(1, D(2009, 2, 1), Decimal(5)), (1, D(2009, 8, 1), None), (2, D(2009, 3, 31), Decimal(1)), (3, D(2009, 12, 31), Decimal(2)),
         (1, D(2010, 1, 1), Decimal(9)), (-1, D(2009, 1, 1), Decimal(9)), (4, None, Decimal(9))],
        "customer_key long, sale_date date, amount decimal(18,2)")
    found = sorted(tuple(r) for r in analysis.customer_retention(star).collect())
    assert found == [(D(2009, 1, 1), 0, 2, 2, 1.0, 6), (D(2009, 1, 1), 1, 2, 0, 0.0, 0), (D(2009, 1, 1), 2, 2, 1, 0.5, 0),
                     (D(2009, 1, 1), 3, 2, 0, 0.0, 0), (D(2009, 10, 1), 0, 1, 1, 1.0, 2)]


def test_change_splits_into_volume_mix_and_price(spark):
    star = spark.createDataFrame(
        [(2008, 1, 10, Decimal(10)), (2009, 1, 10, Decimal(20)), (2008, 2, 10, Decimal(10)), (2009, 2, 30, Decimal(30)),
         (2009, 3, 5, None), (2007, 3, 5, Decimal(5)), (2009, -1, 5, Decimal(5))],
        "year int, product_key long, quantity long, amount decimal(18,2)")
    found = {r.product_key: (r.change, r.volume_effect, r.mix_effect, r.price_effect) for r in analysis.sales_change_drivers(star).collect()}
    assert found == {1: (10, 10.0, -10.0, 10.0), 2: (20, 10.0, 10.0, 0.0)}


def test_forecast_accuracy_of_constant_sales(spark):
    star = spark.createDataFrame([("Beer", D(2006 + m // 12, m % 12 + 1, 1), D(2006 + m // 12, m % 12 + 1, 1), Decimal("7.10")) for m in range(48)],
                                 "category string, sale_date date, month date, amount decimal(18,2)")
    found = {r.horizon: tuple(r)[2:] for r in analysis.forecast_accuracy(star).collect()}
    assert found == {h: (25 - h, 0.0, 0.0, 0.0, 1.0) for h in range(1, 16)}


def test_baskets_of_both_systems(spark):
    lines = spark.createDataFrame(
        [("history", 1, 10), ("history", 1, 20), ("history", 1, 20), ("current", 1, 10), ("current", 2, 99), ("current", 3, 20),
         ("current", 3, None), ("current", 3, 30), ("current", 4, 20)], "source_system string, order_id long, product_id long")
    products = spark.createDataFrame([(10,), (20,), (30,), (-1,)], "product_key long")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in analysis.products_bought_together(lines, products).collect()}
    assert found == {(10, 20): (2, 3, 1, 0.25, 0.5, pytest.approx(1 / 3), pytest.approx(4 / 6)),
                     (20, 30): (3, 1, 1, 0.25, pytest.approx(1 / 3), 1.0, pytest.approx(4 / 3))}
