"""Declarative cleaning of staged columns.

Staging keeps sources as delivered; the warehouse load types and cleans them.
``clean_columns`` applies one named rule per column, so a table's cleaning is
a small mapping rather than code. Every rule turns what it cannot read into
NULL (never an error), so one bad value never stops a load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.functions.dates import serial_to_date, strict_iso_date
from bevmart.functions.labels import clean_category, clean_container, clean_customer_type, clean_gender


OUTER_SPACE = r"^\s+|\s+$"


def _stripped(c: Column) -> Column:
    """Outer white space (spaces, tabs, line breaks) removed; empty becomes NULL."""
    t = F.regexp_replace(c, OUTER_SPACE, "")
    return F.when(t != "", t)


# Rule name -> expression over the raw column.
RULES: dict[str, Callable[[Column], Column]] = {
    "text": _stripped,
    "label": lambda c: F.regexp_replace(c, OUTER_SPACE, ""),
    "upper": lambda c: F.upper(_stripped(c)),
    "bigint": lambda c: _stripped(c.cast("string")).try_cast("bigint"),
    "int": lambda c: _stripped(c.cast("string")).try_cast("int"),
    "decimal": lambda c: _stripped(c.cast("string")).try_cast("decimal(18,2)"),
    "iso_date": lambda c: strict_iso_date(_stripped(c.cast("string"))),
    "serial_date": lambda c: serial_to_date(c.try_cast("double")),
    "gender": clean_gender,
    "customer_type": lambda c: clean_customer_type(_stripped(c)),
    "category": clean_category,
    "container": clean_container,
}


def clean_columns(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Apply ``spec`` (column -> rule name in ``RULES``); other columns pass
    through unchanged and the column order is kept."""
    unknown = {rule for rule in spec.values() if rule not in RULES}
    if unknown:
        raise ValueError(f"unknown cleaning rules: {sorted(unknown)}")
    return df.select(*[RULES[spec[c]](F.col(c)).alias(c) if c in spec else F.col(c) for c in df.columns])


def cleaning_outcomes(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """What ``clean_columns`` does to the values: ``column_name, outcome, value_count``.

    A value is ``missing`` (NULL or only white space), ``discarded`` (the rule
    makes it NULL), ``kept`` (unchanged as text) or ``changed``.
    """
    def outcome(raw: Column, rule: str) -> Column:
        clean = RULES[rule](raw)
        return (F.when(raw.isNull() | ~raw.rlike(r"\S"), "missing").when(clean.isNull(), "discarded")
                .when(clean.cast("string") == raw, "kept").otherwise("changed"))

    values = [F.struct(F.lit(c).alias("column_name"), outcome(F.col(c), rule).alias("outcome")) for c, rule in spec.items()]
    return df.select(F.inline(F.array(*values))).groupBy("column_name", "outcome").agg(F.count(F.lit(1)).alias("value_count"))
