"""Is a series really rising or falling, or does it only vary by season and chance?

The seasonal Kendall test compares a value only with those of the same season in
other years, and counts rises against falls. Neither a season nor single
extreme values can pass for a trend.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

SIGNIFICANT = 0.05
RESULT = StructType([StructField("score", IntegerType()), *[StructField(c, DoubleType()) for c in ("z", "p_value", "yearly_change")],
                     StructField("trend", StringType())])


def seasonal_kendall(values: np.ndarray, season: int = 12) -> tuple[int, float, float, float, str]:
    """Test whole years of values, ``season`` a year: (score, z, p_value, yearly_change, trend).

    ``score`` is the number of rises minus falls over all pairs of years of each
    season; ``p_value`` how likely chance gives one as far from 0. The change is
    the median of all pairs' yearly changes. ``trend`` is rising, falling or none.
    """
    years = np.asarray(values, dtype=float).reshape(-1, season)
    n = len(years)
    early, late = np.triu_indices(n, 1)
    steps = years[late] - years[early]
    score = int(np.sign(steps).sum())
    variance = season * n * (n - 1) * (2 * n + 5) / 18
    for of in years.T:  # equal values of a season can't rise or fall
        variance -= sum(t * (t - 1) * (2 * t + 5) / 18 for t in np.unique(of, return_counts=True)[1].tolist())
    z = (score - int(np.sign(score))) / math.sqrt(variance) if score else 0.0
    p_value = math.erfc(abs(z) / math.sqrt(2))
    change = float(np.median(steps / (late - early)[:, None])) if n > 1 else 0.0
    return score, z, p_value, change, "none" if p_value >= SIGNIFICANT else "rising" if score > 0 else "falling"


@F.pandas_udf(RESULT)
def trend_test(series: pd.Series) -> pd.DataFrame:
    """``seasonal_kendall`` of monthly series over whole years."""
    return pd.DataFrame([seasonal_kendall(values) for values in series], columns=RESULT.names)
