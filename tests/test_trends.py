"""Trend tests, forecasts that add up and handovers, on series and sales made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from bevmart import jobs
from bevmart.operators.reconcile import reconciled
from bevmart.operators.trend import seasonal_kendall
from bevmart.plans.handover import seller_handover


def test_planted_trends_are_found_and_flat_series_are_not():
    rng = np.random.default_rng(5)
    season = 10 * np.sin(np.arange(48) * np.pi / 6)
    found = {slope: [seasonal_kendall(season + rng.normal(0, 1, 48) + slope * np.arange(48) / 12)[4] for _ in range(200)] for slope in (0, 1, -1)}
    assert found[1].count("rising") > 190 and found[-1].count("falling") > 190
    assert found[0].count("none") > 180


def test_trend_by_hand():
    # One season in four years, 1 2 2 4: five rises, one tie. The variance is 26/3 less 1 for the tie.
    score, z, p_value, change, trend = seasonal_kendall(np.array([1, 2, 2, 4]), season=1)
    assert (score, trend) == (5, "none") and z == pytest.approx(4 / np.sqrt(26 / 3 - 1)) and change == 1.0
    assert 0.14 < p_value < 0.16
    assert seasonal_kendall(np.full(48, 0.5))[:4] == (0, 0.0, 1.0, 0.0)


def test_reconciled_by_hand():
    # Two parts forecast at 1 and 2, their sum at 6: each of the three gives way by one.
    assert reconciled(np.array([1.0, 2.0, 6.0]), [("a",), ("b",), (None,)]) == pytest.approx([2, 3, 5])


def test_forecasts_add_up(spark, small_root):
    rows = {(r.region, r.category, r.month): r for r in jobs.forecast_reconciled(spark, small_root).collect()}
    series = {k[:2] for k in rows}
    pairs = [k for k in series if None not in k]
    assert len(rows) == 15 * len(series) and {k[2] for k in rows} == {dt.date(2010 + m // 12, m % 12 + 1, 1) for m in range(15)}
    index = {r.calendar_month: r.seasonal_index for r in jobs.seasonality_index(spark, small_root).collect()}
    months = {r.month: float(r.amount) for r in jobs.monthly_sales(spark, small_root).collect()}
    level = sum(v for m, v in months.items() if m.year == 2009) / 12
    for month in {k[2] for k in rows}:
        assert rows[None, None, month].base_forecast == pytest.approx(index[month.month] * level)
        for region, category in series:
            under = [p for p in pairs if region in (None, p[0]) and category in (None, p[1])]
            assert rows[region, category, month].forecast == pytest.approx(sum(rows[*p, month].forecast for p in under), abs=0.3)
        # At the minimum, no pair can move without making the sum of squares larger.
        gap = {s: rows[*s, month].forecast - rows[*s, month].base_forecast for s in series}
        for r, c in pairs:
            assert gap[r, c] + gap[r, None] + gap[None, c] + gap[None, None] == pytest.approx(0, abs=0.1)


def test_share_trends(spark, small_root):
    star = jobs.sales_star(spark, small_root).where("product_key <> -1 AND year BETWEEN 2006 AND 2009").toPandas()
    star["place"] = [(d.year - 2006) * 12 + d.month - 1 for d in star.sale_date]
    total = star.groupby("place").quantity.sum().reindex(range(48), fill_value=0).to_numpy(float)
    found = {(r.attribute, r.value): r for r in jobs.share_trend_test(spark, small_root).collect()}
    count = 0
    for attribute, column in {"diet": "is_diet", "container": "container", "category": "category", "product": "product_key"}.items():
        for value, rows in star.groupby(column):
            units = rows.groupby("place").quantity.sum().reindex(range(48), fill_value=0).to_numpy(float)
            row, count = found[attribute, str(value).lower() if attribute == "diet" else str(value)], count + 1
            expected = seasonal_kendall(np.divide(units, total, out=np.zeros(48), where=total != 0))
            assert tuple(row)[2:] == pytest.approx(expected)
    assert len(found) == count


def test_handover_by_hand(spark):
    day = lambda n: dt.date(2008, 1, 1) + dt.timedelta(n)
    rows = [  # order, day, customer, salesperson, amount
        (1, 0, 7, 1, 5), (2, 10, 7, 1, 5), (3, 5, 7, 2, 5), (3, 5, 7, 2, 5),  # regular for 1, who leaves on day 20
        (4, 20, 8, 1, 5), (5, 8, 8, 2, 5), (6, 9, 8, 2, 5),  # regular for 2, not for 1
        (7, 20, 9, 1, 1), (8, -400, 9, 2, 1), (9, -401, 9, 2, 1),  # the older orders don't count
        (10, 30, 7, 2, 2), (10, 30, 7, 2, 2), (11, 40, 7, 3, None), (12, 50, 8, 2, 9), (13, None, 7, 3, 9), (14, 60, -1, 3, 9), (15, 60, 7, -1, 9),
    ]
    sales = spark.createDataFrame([(o, None if d is None else day(d), c, e, a and Decimal(a)) for o, d, c, e, a in rows],
                                  "order_id long, sale_date date, customer_key long, employee_key long, amount decimal(18,2)")
    found = sorted(map(tuple, seller_handover(sales).collect()))
    assert found == [(1, 2, day(20), 2, 1, 2, Decimal(4)), (1, 3, day(20), 2, 1, 1, Decimal(0))]
