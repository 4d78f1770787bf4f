"""Property tests: the interval price join against a brute-force lookup over
random price histories and sale dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from bevmart.operators.asof import price_asof, price_intervals

DAY0 = dt.date(2005, 1, 1)

prices_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 1500),
              st.one_of(st.none(), st.integers(1, 999).map(lambda c: Decimal(c) / 100))),
    max_size=25,
)
sales_strategy = st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-100, 1700))), min_size=1,
                          max_size=40)


def _brute_force(prices, product, day):
    """Latest price starting on or before the day, else the oldest; the
    highest price on a start date with two; NULL prices ignored."""
    if day is None:
        return None
    history = {}
    for p, start, price in prices:
        if p == product and price is not None:
            history[start] = max(price, history.get(start, price))
    if not history:
        return None
    before = [s for s in history if s <= day]
    return history[max(before)] if before else history[min(history)]


@settings(max_examples=8, deadline=None)
@given(prices_strategy, sales_strategy)
def test_price_asof_matches_brute_force(spark, prices, sales):
    price_df = spark.createDataFrame(
        [(p, DAY0 + dt.timedelta(days=s), price) for p, s, price in prices],
        "product_id long, valid_from date, price decimal(18,2)",
    )
    sale_df = spark.createDataFrame(
        [(i, p, None if d is None else DAY0 + dt.timedelta(days=d)) for i, (p, d) in enumerate(sales)],
        "line long, product long, day date",
    )
    for bucket_days in (None, 90):
        priced = price_asof(sale_df, price_intervals(price_df), "product", "day", "price", bucket_days=bucket_days).collect()
        assert len(priced) == len(sales)
        out = {r["line"]: r["price"] for r in priced}
        for i, (p, d) in enumerate(sales):
            assert out[i] == _brute_force(prices, p, d)
