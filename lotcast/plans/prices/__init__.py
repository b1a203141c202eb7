"""Seasonality, distributions and correlations of prices."""
