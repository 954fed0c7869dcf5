"""Structured Streaming versions of the loads and data quality checks."""
