"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

RAW_TABLES = ["history_sales", "current_bills", "field_sales", "customer_feed", "staff_sheet", "stock_text",
              "product_catalog", "price_list", "geo_areas"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > rel * max(1.0, abs(x)):
                return False
        elif x != y:
            return False
    return True


def normalized(df) -> list[tuple]:
    """All rows in a fixed order, with floating-point numbers to nine digits."""
    short = lambda v: float(f"{v:.9g}") if isinstance(v, float) else v
    return sorted((tuple(short(_norm(v)) for v in r) for r in df.collect()), key=_key)


def assert_same_rows(df, con, sql: str) -> None:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, f"first differences: {bad[:3]}"
