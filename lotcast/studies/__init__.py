"""Experiments that compare models and feature sets out of sample."""
