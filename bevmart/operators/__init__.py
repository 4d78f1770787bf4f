"""Reusable DataFrame operators: keys, as-of prices, windows, series and forecasts."""
