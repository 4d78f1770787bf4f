"""Running totals, top-k, shares and forecasts against brute-force Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from bevmart.operators.forecast import Z_95, ses_forecast
from bevmart.operators.seasonal import detect_season, holt_winters, seasonal_forecast
from bevmart.operators.series import explode_series, monthly_series
from bevmart.operators.windows import running_totals, share_of_total, top_k


def test_running_totals_match_brute_force_across_partitions(spark):
    rng = random.Random(3)
    rows = [(k, Decimal(rng.choice([0, 5, 10, 10, 25, 1000])) + Decimal("0.01") * rng.randrange(100))
            for k in range(2000)]
    df = spark.createDataFrame(rows, "key long, amount decimal(38,2)").repartition(7)
    out = running_totals(df, [F.col("amount").desc(), F.col("key").asc()], "amount", "position", "cumulative")
    got = sorted((r["position"], r["key"], r["cumulative"]) for r in out.collect())
    expected, running = [], Decimal(0)
    for i, (k, a) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        running += a
        expected.append((i, k, running))
    assert got == expected


def test_pareto_example(spark):
    # Retail totals 50, 20, 10, 10, 10: one top customer holding half the amount.
    from bevmart.plans.reports import retail_pareto_share

    star = spark.createDataFrame(
        [(1, "R", Decimal("50")), (2, "R", Decimal("20")), (3, "R", Decimal("10")), (4, "R", Decimal("10")),
         (5, "R", Decimal("10")), (6, "W", Decimal("500")), (-1, "Unknown", Decimal("70"))],
        "customer_key long, customer_type string, amount decimal(18,2)",
    )
    r = retail_pareto_share(star).first()
    assert (r["retail_customers"], r["top_customers"], r["top_amount"], r["top_share"]) == (5, 1, Decimal("50.00"), 0.5)


def test_top_k_and_shares(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("b", 4, 1)], "g string, k long, v long")
    top = top_k(df, [F.col("v").desc(), F.col("k").asc()], 2, by=["g"])
    assert sorted((r["g"], r["position"], r["k"]) for r in top.collect()) == [("a", 1, 3), ("a", 2, 1), ("b", 1, 4)]
    shares = share_of_total(df, ["g"], "v", "s").groupBy("g").agg(F.sum("s").alias("t")).collect()
    assert all(math.isclose(r["t"], 1.0) for r in shares)


def _ses_loop(y, alpha=0.3, horizon=15):
    level, errors = y[0], []
    for v in y[1:]:
        e = v - level
        errors.append(e)
        level += alpha * e
    sigma = math.sqrt(sum(e * e for e in errors) / len(errors)) if errors else None
    out = []
    for h in range(1, horizon + 1):
        w = None if sigma is None else Z_95 * sigma * math.sqrt(1 + (h - 1) * alpha * alpha)
        out.append((h, level, None if w is None else level - w, None if w is None else level + w, sigma))
    return out


@pytest.mark.parametrize("values", [[100.0, 110.0], [5.0, 5.0, 5.0, 5.0], [42.0],
                                    [float(v) for v in np.random.default_rng(1).integers(0, 1000, 48)]])
def test_ses_forecast_matches_loop(spark, values):
    months = [dt.date(2006 + i // 12, i % 12 + 1, 1) for i in range(len(values))]
    series = spark.createDataFrame([(months, values)], "months array<date>, values array<double>")
    got = sorted((r["horizon"], r["forecast"], r["lower"], r["upper"], r["sigma"])
                 for r in ses_forecast(series, []).collect())
    for g, e in zip(got, _ses_loop(values)):
        assert g[0] == e[0]
        for a, b in zip(g[1:], e[1:]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if values == [100.0, 110.0]:
        assert math.isclose(got[0][1], 103.0) and math.isclose(got[0][4], 10.0)
    if len(set(values)) == 1 and len(values) > 1:
        assert got[0][2] == got[0][3]


def test_monthly_series_fills_gaps(spark):
    rows = spark.createDataFrame([("a", dt.date(2006, 1, 1), 3), ("a", dt.date(2006, 3, 1), 4),
                                  ("a", dt.date(2005, 12, 1), 99), ("b", dt.date(2006, 2, 1), 1)],
                                 "k string, month date, v long")
    s = monthly_series(rows, ["k"], "month", "v", "2006-01-01", "2006-03-31")
    got = {r["k"]: list(r["values"]) for r in s.collect()}
    assert got == {"a": [3, 0, 4], "b": [0, 1, 0]}
    assert explode_series(s, ["k"]).count() == 6


def test_seasonality_is_detected_and_forecast(spark):
    t = np.arange(48)
    y = 1000 + 5 * t + 200 * np.sin(2 * np.pi * t / 12) + np.random.default_rng(5).normal(0, 10, 48)
    assert detect_season(y) == 12
    assert detect_season(np.full(48, 7.0)) == 1
    fc = holt_winters(y, 12)
    future = 1000 + 5 * np.arange(48, 60) + 200 * np.sin(2 * np.pi * np.arange(48, 60) / 12)
    assert np.max(np.abs(fc["forecast"].to_numpy() - future)) < 80
    assert (fc["lower"] <= fc["forecast"]).all() and (fc["forecast"] <= fc["upper"]).all()
    months = [dt.date(2006 + i // 12, i % 12 + 1, 1) for i in range(48)]
    df = spark.createDataFrame([("x", m, float(v)) for m, v in zip(months, y)], "k string, month date, value double")
    out = seasonal_forecast(df, ["k"], horizon=3).orderBy("horizon").collect()
    assert [r["month"] for r in out] == [dt.date(2010, 1, 1), dt.date(2010, 2, 1), dt.date(2010, 3, 1)]
    assert out[0]["season_length"] == 12


def test_sales_over_time_adds_up(spark, small_root):
    from bevmart.jobs import warehouse
    from bevmart.plans.reports import monthly_sales, sales_over_time

    star = warehouse(spark, small_root).sales_star
    by_quarter = sales_over_time(star, "quarter", ["region"]).agg(F.sum("lines").alias("n"), F.sum("amount").alias("a"))
    by_month = monthly_sales(star, "1990-01-01", "2030-12-31").agg(F.sum("lines").alias("n"), F.sum("amount").alias("a"))
    assert tuple(by_quarter.first()) == tuple(by_month.first())
