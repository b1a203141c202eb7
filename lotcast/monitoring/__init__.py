"""Forecast monitoring: recording, validation, scoring and publishing."""
