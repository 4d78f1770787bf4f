"""Point-in-time ages, tenure, age groups and bands at their edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bevmart.functions.dates import completed_years, date_key, serial_to_date, strict_iso_date
from bevmart.functions.labels import (
    CUSTOMER_AGE_GROUPS,
    EMPLOYEE_AGE_BANDS,
    TENURE_BANDS,
    band_label,
    clean_category,
    clean_container,
    clean_customer_type,
    clean_gender,
    is_diet,
)

D = dt.date


@pytest.mark.parametrize(
    "start, on, years",
    [
        (D(1971, 6, 15), D(2006, 6, 14), 34),
        (D(1971, 6, 15), D(2006, 6, 15), 35),
        (D(1966, 12, 31), D(2006, 1, 1), 39),
        (D(1980, 2, 29), D(2007, 2, 28), 26),
        (D(1980, 2, 29), D(2007, 3, 1), 27),
        (D(1980, 2, 29), D(2008, 2, 29), 28),
        (D(2000, 1, 1), D(2000, 1, 1), 0),
        (D(2007, 1, 2), D(2007, 1, 1), None),
        (None, D(2007, 1, 1), None),
        (D(1970, 1, 1), None, None),
    ],
)
def test_completed_years(spark, start, on, years):
    df = spark.createDataFrame([(start, on)], "start date, on date")
    assert df.select(completed_years("start", "on").alias("y")).first()["y"] == years


def test_completed_years_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for _ in range(400):
        s = D(1920, 1, 1) + dt.timedelta(days=rng.randrange(0, 40000))
        o = D(1990, 1, 1) + dt.timedelta(days=rng.randrange(0, 9000))
        rows.append((s, o))
    df = spark.createDataFrame(rows, "start date, on date")
    got = [r["y"] for r in df.select(completed_years("start", "on").alias("y")).collect()]

    def years(s, o):
        n = o.year - s.year - ((o.month, o.day) < (s.month, s.day))
        return n if n >= 0 else None

    assert got == [years(s, o) for s, o in rows]


@pytest.mark.parametrize(
    "age, label",
    [(0, "0-19"), (19, "0-19"), (20, "20-39"), (39, "20-39"), (40, "40-50"), (50, "40-50"),
     (51, "51-65"), (65, "51-65"), (66, "66+"), (101, "66+"), (None, "Unknown")],
)
def test_customer_age_groups(spark, age, label):
    df = spark.createDataFrame([(age,)], "age int")
    assert df.select(band_label("age", CUSTOMER_AGE_GROUPS).alias("g")).first()["g"] == label


@pytest.mark.parametrize("age, label", [(33, "<34"), (34, "34-40"), (40, "34-40"), (41, "41-48"),
                                        (48, "41-48"), (49, "49+"), (None, "Unknown")])
def test_employee_age_bands(spark, age, label):
    df = spark.createDataFrame([(age,)], "age int")
    assert df.select(band_label("age", EMPLOYEE_AGE_BANDS).alias("g")).first()["g"] == label


@pytest.mark.parametrize("years, label", [(0, "0-3"), (3, "0-3"), (4, "4-6"), (6, "4-6"), (7, "7+"), (None, "Unknown")])
def test_tenure_bands(spark, years, label):
    df = spark.createDataFrame([(years,)], "y int")
    assert df.select(band_label("y", TENURE_BANDS).alias("g")).first()["g"] == label


def test_serials_dates_and_keys(spark):
    df = spark.createDataFrame([(36367.0148, "2004-02-29"), (None, "1969-02-30"), (1.0, "2002-2-3"),
                                (40000.99, " 2002-02-03")], "serial double, text string")
    rows = df.select(serial_to_date("serial").alias("d"), strict_iso_date("text").alias("t"),
                     date_key(F.lit(D(2009, 3, 7))).alias("k")).collect()
    assert [r["d"] for r in rows] == [D(1999, 7, 26), None, D(1899, 12, 31), D(2009, 7, 6)]
    assert [r["t"] for r in rows] == [D(2004, 2, 29), None, None, None]
    assert rows[0]["k"] == 20090307


def test_cleaning_rules(spark):
    df = spark.createDataFrame(
        [(" beer", "BOTTLE ", " w ", "Female", "Diet Cola"), ("ENERGY DRINK", "can", "Retail", " m", "Dietrich Dark"),
         (None, "jar", "X", "x", "DIET"), ("Soda ", None, "r", None, "Cola (diet)")],
        "category string, container string, type string, gender string, name string",
    )
    rows = df.select(clean_category("category").alias("c"), clean_container("container").alias("k"),
                     clean_customer_type("type").alias("t"), clean_gender("gender").alias("g"),
                     is_diet("name").alias("d")).collect()
    assert [tuple(r) for r in rows] == [
        ("Beer", "bottle", "W", "F", True),
        ("Energy Drink", "can", None, "M", False),
        (None, None, None, None, True),
        ("Soda", None, "R", None, True),
    ]


def test_clean_columns(spark):
    from bevmart.functions.cleaning import clean_columns

    # Made-up staged rows with padded, empty and unreadable values.
    df = spark.createDataFrame([(" 12 ", " Ana ", "2004-02-29", 36367.5, " female", "x"),
                                ("x1", "   ", "1969-02-30", None, "?", "keep")],
                               "id string, name string, born string, hired double, gender string, other string")
    spec = {"id": "bigint", "name": "text", "born": "iso_date", "hired": "serial_date", "gender": "gender"}
    rows = [tuple(r) for r in clean_columns(df, spec).collect()]
    assert rows == [(12, "Ana", D(2004, 2, 29), D(1999, 7, 26), "F", "x"), (None, None, None, None, None, "keep")]
    with pytest.raises(ValueError):
        clean_columns(df, {"id": "nonsense"})
