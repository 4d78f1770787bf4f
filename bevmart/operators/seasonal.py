"""Seasonal monthly forecasts, with the season length detected from the data.

Additive Holt-Winters (level, trend and season, the ETS(A,A,A) model that
dashboard forecasts use), fitted per series by a grid search over the
smoothing weights. The season length is the lag where the autocorrelation of
the de-trended series peaks highest, when that peak is significant;
otherwise the series has no season and the model reduces to Holt's linear
trend.

Each series is a bounded array of months, so every group holds at most a few
dozen points: Spark groups the series and a numpy fit runs per group in
``applyInPandas``.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField, StructType

from bevmart.operators.forecast import Z_95
from bevmart.runtime import ship_package

# Smoothing weights tried for level, trend and season.
WEIGHT_GRID = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
TREND_GRID = (0.0, 0.05, 0.1, 0.2)


def detect_season(y: np.ndarray, max_lag: int | None = None) -> int:
    """Season length: the lag whose autocorrelation of the de-trended series
    is a local peak, significant, and the highest such peak; 1 when there is
    none. Requiring a peak keeps the slow decay of a persistent series (high
    correlation at lags 1, 2, 3, ...) from passing for a short season."""
    n = len(y)
    if n < 8:
        return 1
    t = np.arange(n)
    slope, intercept = np.polyfit(t, y, 1)
    r = y - (slope * t + intercept)
    denom = float(np.dot(r, r))
    if denom <= 1e-12 * max(1.0, float(np.dot(y, y))):
        return 1
    top = min(max_lag or n // 2, n // 2)
    acf = {lag: float(np.dot(r[lag:], r[:-lag])) / denom for lag in range(1, top + 2) if lag < n}
    threshold = 2.0 / np.sqrt(n)
    best_lag, best_acf = 1, threshold
    for lag in range(2, top + 1):
        peak = acf[lag] > acf[lag - 1] and acf[lag] >= acf.get(lag + 1, -1.0)
        if peak and acf[lag] > best_acf:
            best_lag, best_acf = lag, acf[lag]
    return best_lag


def _fit(y: np.ndarray, m: int, alpha: float, beta: float, gamma: float):
    """One pass of additive Holt-Winters; returns the final state and the
    one-step errors."""
    if m > 1:
        level = y[:m].mean()
        trend = (y[m:2 * m].mean() - y[:m].mean()) / m if len(y) >= 2 * m else 0.0
        season = list(y[:m] - level)
    else:
        level, trend, season = y[0], (y[1] - y[0]) if len(y) > 1 else 0.0, [0.0]
    errors = []
    for i, value in enumerate(y):
        s = season[i % m] if m > 1 else 0.0
        pred = level + trend + s
        e = value - pred
        errors.append(e)
        new_level = level + trend + alpha * e
        trend = trend + alpha * beta * e
        if m > 1:
            season[i % m] = s + gamma * (1 - alpha) * e
        level = new_level
    return level, trend, season, np.array(errors)


def holt_winters(y: np.ndarray, horizon: int, z: float = Z_95) -> pd.DataFrame:
    """Forecast ``horizon`` steps of one series with an interval."""
    m = detect_season(y)
    gammas = WEIGHT_GRID if m > 1 else (0.0,)
    best = None
    for alpha, beta, gamma in itertools.product(WEIGHT_GRID, TREND_GRID, gammas):
        level, trend, season, err = _fit(y, m, alpha, beta, gamma)
        sse = float(np.dot(err[1:], err[1:]))
        if best is None or sse < best[0]:
            best = (sse, alpha, beta, gamma, level, trend, season, err)
    _, alpha, beta, gamma, level, trend, season, err = best
    n = len(y)
    sigma = float(np.sqrt(np.mean(err[1:] ** 2))) if n > 1 else float("nan")
    rows = []
    for h in range(1, horizon + 1):
        s = season[(n + h - 1) % m] if m > 1 else 0.0
        point = level + h * trend + s
        # Variance multiplier of the additive model: sum of squared weights of future errors.
        c2 = sum((alpha * (1 + j * beta) + (gamma * (1 - alpha) if m > 1 and j % m == 0 else 0.0)) ** 2
                 for j in range(1, h))
        width = z * sigma * np.sqrt(1 + c2) if n > 1 else float("nan")
        rows.append((h, point, point - width, point + width, sigma, m))
    return pd.DataFrame(rows, columns=["horizon", "forecast", "lower", "upper", "sigma", "season_length"])


def seasonal_forecast(series_rows: DataFrame, keys: Sequence[str], month: str = "month", value: str = "value",
                      horizon: int = 15, z: float = Z_95) -> DataFrame:
    """Forecast every series in ``series_rows`` (keys, month, value; gap-free
    months) ``horizon`` months past its last month."""
    key_fields = [series_rows.schema[k] for k in keys]
    out_schema = StructType(
        key_fields
        + [
            StructField("horizon", IntegerType()),
            StructField("month", DateType()),
            StructField("forecast", DoubleType()),
            StructField("lower", DoubleType()),
            StructField("upper", DoubleType()),
            StructField("sigma", DoubleType()),
            StructField("season_length", IntegerType()),
        ]
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(month)
        y = pdf[value].astype("float64").to_numpy()
        out = holt_winters(y, horizon, z)
        last = pd.Timestamp(pdf[month].iloc[-1])
        out["month"] = [(last + pd.DateOffset(months=int(h))).date() for h in out["horizon"]]
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["horizon"] = out["horizon"].astype("int32")
        out["season_length"] = out["season_length"].astype("int32")
        return out[[f.name for f in out_schema.fields]]

    ship_package(series_rows.sparkSession)
    rows = series_rows.select(*keys, F.col(month).alias(month), F.col(value).cast("double").alias(value))
    return rows.groupBy(*keys).applyInPandas(fit_group, schema=out_schema)
