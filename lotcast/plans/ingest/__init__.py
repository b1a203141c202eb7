"""Parsing landed documents, building bars and collecting feeds."""
