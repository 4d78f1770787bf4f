"""Label and cleaning expressions: age groups, bands, cleaned categories.

All bands are parameters with the warehouse's defaults; each is a list of
``(low, high, label)`` with inclusive bounds and ``high=None`` for an open top.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Customer age groups stored on each sale, inclusive bounds.
CUSTOMER_AGE_GROUPS = [(0, 19, "0-19"), (20, 39, "20-39"), (40, 50, "40-50"), (51, 65, "51-65"), (66, None, "66+")]

# Salesperson age bands: lower edge included.
EMPLOYEE_AGE_BANDS = [(None, 33, "<34"), (34, 40, "34-40"), (41, 48, "41-48"), (49, None, "49+")]

# Salesperson seniority (completed years of service), inclusive bounds.
TENURE_BANDS = [(0, 3, "0-3"), (4, 6, "4-6"), (7, None, "7+")]

# The product categories of the catalogue, in their output spelling.
CATEGORIES = ["Beer", "Cola", "Energy Drink", "Juice", "Soda"]

# Valid containers, lower case.
CONTAINERS = ["can", "bottle"]

# Customer types: R retail, W wholesale.
CUSTOMER_TYPES = ["R", "W"]

# A product is diet when its name holds the word "diet" in any case.
DIET_PATTERN = r"(?i)\bdiet\b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_label(value: str | Column, bands: Sequence[tuple], otherwise: str = UNKNOWN) -> Column:
    """Map a number to the label of the first band that holds it."""
    v = _col(value)
    expr = None
    for low, high, label in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (v >= low)
        if high is not None:
            cond = cond & (v <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if otherwise is not None else expr


def band_order(label: str | Column, bands: Sequence[tuple]) -> Column:
    """Position of a band label in its band list (youngest first), NULL otherwise."""
    lab = _col(label)
    expr = None
    for i, (_, _, name) in enumerate(bands):
        expr = F.when(lab == name, i) if expr is None else expr.when(lab == name, i)
    return expr


def clean_text(value: str | Column) -> Column:
    """Outer spaces removed; empty becomes NULL."""
    t = F.trim(_col(value))
    return F.when(t != "", t)


def clean_category(value: str | Column, categories: Sequence[str] = CATEGORIES) -> Column:
    """Trimmed category matched without case to the known list, in its canonical
    spelling; anything else is NULL."""
    t = F.lower(F.trim(_col(value)))
    expr = None
    for name in categories:
        expr = F.when(t == name.lower(), name) if expr is None else expr.when(t == name.lower(), name)
    return expr


def clean_container(value: str | Column, containers: Sequence[str] = CONTAINERS) -> Column:
    t = F.lower(F.trim(_col(value)))
    return F.when(t.isin(list(containers)), t)


def clean_customer_type(value: str | Column, types: Sequence[str] = CUSTOMER_TYPES) -> Column:
    t = F.upper(F.trim(_col(value)))
    return F.when(t.isin(list(types)), t)


def clean_gender(value: str | Column) -> Column:
    """F for F or FEMALE, M for M or MALE, ignoring case and outer spaces."""
    t = F.upper(F.trim(_col(value)))
    return F.when(t.isin("F", "FEMALE"), "F").when(t.isin("M", "MALE"), "M")


def is_diet(name: str | Column, pattern: str = DIET_PATTERN) -> Column:
    return _col(name).rlike(pattern)


def or_unknown(value: str | Column) -> Column:
    return F.coalesce(_col(value), F.lit(UNKNOWN))
