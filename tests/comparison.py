"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starcube.cli import get_jobs
from starcube.plans import (
    analyses_sql,
    files_sql,
    loads_sql,
    quality_sql,
    reports_sql,
    streams_sql,
)
from tests.builders import SCHEMAS

# Reference SQL by job name, for the jobs that define it.
REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in (
        files_sql,
        quality_sql,
        loads_sql,
        reports_sql,
        analyses_sql,
        streams_sql,
    )
    for name in get_jobs()
    if hasattr(module, name.upper())
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Timestamps remain timezone-aware."""
    table = _to_arrow(result)
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert row-by-row equality, with a tolerance for floating-point values."""

    def values_match(a: object, b: object) -> bool:
        both_doubles = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) if both_doubles else a == b
        )

    assert [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not all(map(values_match, row, expected_row))
    ][:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that the result matches the query's column names, types and rows, ignoring row order."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, query)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_close(collect_sorted(actual), collect_sorted(expected))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()
