"""Scheduled ingestion, retraining, forecasting and export jobs. Each can be rerun safely."""
