"""Predefined jobs. Each takes a session and a data directory of ``<table>.parquet`` tables, and returns a DataFrame.

The data directory is never modified. Jobs that write output use a new scratch directory unless given a target,
so all of them are safe to try on real data. Each module has a ``<module>_sql`` counterpart with independent
DuckDB reference queries, and the tests compare the results of the two.
"""
