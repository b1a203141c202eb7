"""Readers and writers for raw tables, landed documents, keyed tables and published documents."""
