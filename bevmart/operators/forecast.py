"""Monthly forecasts with prediction intervals, for any number of series.

Simple exponential smoothing runs as a fold (``aggregate``) over each
series' array inside the JVM, so thousands of series forecast in one job
with no Python. The interval follows the state-space form of the method
(Hyndman, Koehler, Ord and Snyder, *Forecasting with Exponential Smoothing*,
2008): the h-step variance is ``sigma^2 * (1 + (h - 1) * alpha^2)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two-sided 95% normal quantile.
Z_95 = 1.959964


def ses_forecast(
    series: DataFrame,
    keys: Sequence[str],
    alpha: float = 0.3,
    horizon: int = 15,
    z: float = Z_95,
) -> DataFrame:
    """Forecast each series ``h = 1..horizon`` months past its last month.

    Input: ``keys, months, values`` as made by ``monthly_series``. The level
    starts at the first value; each later value updates it by ``alpha`` times
    the one-step error. ``sigma`` is the root mean square of those errors.
    Output: ``keys, horizon, month, forecast, lower, upper, sigma``; a
    one-point series has NULL bounds and sigma, a constant one zero width.
    """
    y = F.transform(F.col("values"), lambda v: v.cast("double"))
    n = F.size(F.col("values"))
    init = F.struct(F.element_at(y, 1).alias("level"), F.lit(0.0).alias("sse"))

    def step(acc, x):
        err = x - acc["level"]
        return F.struct((acc["level"] + F.lit(alpha) * err).alias("level"), (acc["sse"] + err * err).alias("sse"))

    fitted = series.where(n >= 1).select(
        *keys,
        F.element_at(F.col("months"), -1).alias("__last"),
        F.aggregate(F.slice(y, 2, n - 1), init, step).alias("__fit"),
        n.alias("__n"),
    )
    sigma = F.when(F.col("__n") > 1, F.sqrt(F.col("__fit.sse") / (F.col("__n") - 1)))
    h = F.col("horizon")
    width = F.lit(z) * F.col("sigma") * F.sqrt(1 + (h - 1) * F.lit(alpha * alpha))
    return (
        fitted.select(
            *keys,
            "__last",
            F.col("__fit.level").alias("forecast"),
            sigma.alias("sigma"),
            F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
        )
        .select(
            *keys,
            h.cast("int").alias("horizon"),
            F.add_months(F.col("__last"), h).alias("month"),
            "forecast",
            (F.col("forecast") - width).alias("lower"),
            (F.col("forecast") + width).alias("upper"),
            "sigma",
        )
    )
