"""Incremental ingestion of landed files into the warehouse with Structured Streaming."""
