"""Backtests, feature selection, model comparisons and forecasts."""
