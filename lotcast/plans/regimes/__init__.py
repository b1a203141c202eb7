"""Trends, labeled regimes, events and early warnings."""
