"""Make forecasts of totals and of their parts add up."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bevmart.runtime import ship_package


def reconciled(values: np.ndarray, keys: list[tuple]) -> np.ndarray:
    """The values that add up and are closest to ``values`` by least squares.

    ``keys`` name each value's group; None stands for all groups in that place.
    Keys without None are parts, and every other value is the sum of the parts
    that it covers.
    """
    parts = [k for k in keys if None not in k]
    covers = np.array([[all(a is None or a == b for a, b in zip(key, part)) for part in parts] for key in keys], dtype=float)
    best, *_ = np.linalg.lstsq(covers, values, rcond=None)
    return covers @ best


def reconcile(forecasts: DataFrame, keys: Sequence[str], period: str, value: str, out: str) -> DataFrame:
    """Add ``out`` to ``forecasts``: the values of each ``period`` that add up, closest to ``value``.

    NULL in a key stands for all groups. The groups of one period are solved
    together, so keys should be labels of reference tables.
    """
    ship_package(forecasts.sparkSession)
    schema = StructType([*forecasts.schema.fields, StructField(out, DoubleType())])

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        labels = [tuple(None if pd.isna(x) else x for x in row) for row in rows[list(keys)].itertuples(index=False)]
        return rows.assign(**{out: reconciled(rows[value].to_numpy(), labels)})

    return forecasts.groupBy(F.col(period)).applyInPandas(solve, schema)
