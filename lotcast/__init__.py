"""Price bars, features, forecasts and market analysis for commodity auctions, built on PySpark."""

__version__ = "0.1.0"
