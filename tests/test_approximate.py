"""Approximate reports stay within their stated error bounds of the exact
answers computed from the same star."""

from __future__ import annotations

from pyspark.sql import functions as F

from bevmart.jobs import warehouse
from bevmart.plans import reports


def test_approx_distinct_customers_within_bounds(spark, mid_root):
    star = warehouse(spark, mid_root).sales_star
    approx = {(r["month"], r["region"]): r["approx_customers"]
              for r in reports.approx_active_customers_monthly(star).collect()}
    exact = {(r["month"], r["region"]): r["n"] for r in star.where(
        F.col("sale_date").isNotNull() & (F.col("customer_key") != -1)).groupBy("month", "region").agg(
        F.count_distinct("customer_key").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 1.0)


def test_approx_quantiles_within_rank_bounds(spark, mid_root):
    star = warehouse(spark, mid_root).sales_star
    values = {}
    for r in star.where(F.col("amount").isNotNull()).select("category", "amount").collect():
        values.setdefault(r["category"], []).append(float(r["amount"]))
    for r in reports.approx_line_amount_quantiles(star).collect():
        v = sorted(values[r["category"]])
        n = len(v)
        assert r["lines"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, x in enumerate(v, start=1) if x == got]
            assert ranks, f"{got} is not a value of {r['category']}"
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
