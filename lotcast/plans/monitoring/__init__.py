"""Forecast ledgers and accuracy monitoring."""
