"""Sinks for Parquet tables, the Spark catalog and relational databases."""
