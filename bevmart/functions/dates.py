"""Date expressions used by the loads and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet date serials count days from this day.
SPREADSHEET_EPOCH = "1899-12-30"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completed_years(start: str | Column, on: str | Column) -> Column:
    """Whole years from ``start`` to ``on``: the year difference, less one when
    ``on`` falls before that year's anniversary.

    Comparing (month, day) pairs makes a 29 February anniversary fall on
    1 March in common years. NULL when either date is NULL or the result is
    negative.
    """
    s, d = _col(start), _col(on)
    in_year = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    # From start on, years are never negative; NULL dates fail the comparison.
    return F.when(s <= d, F.year(d) - F.year(s) - (in_year(d) < in_year(s)).cast("int"))


def date_key(d: str | Column) -> Column:
    """yyyyMMdd as an integer, NULL for a NULL date."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def serial_to_date(serial: str | Column) -> Column:
    """Spreadsheet serial to a date: the epoch plus the whole part of the serial
    in days; the fraction is a time of day and is dropped."""
    c = _col(serial)
    return F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), c.cast("int"))


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def quarter_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "quarter")


def strict_iso_date(text: str | Column) -> Column:
    """A ``yyyy-MM-dd`` string that names a real calendar day, as a date; NULL
    otherwise (other layouts, impossible days, stray characters)."""
    c = _col(text)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
