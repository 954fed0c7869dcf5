"""Schema validation and column completeness profiling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Validate that ``df`` has all of the given columns and return it. Extra columns are allowed."""
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise SchemaError(f"{table} lacks {', '.join(missing)}")
    return df


def require_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and return it. Types must match exactly: int is not coerced to bigint."""
    actual = dict(require_columns(df, schema.names, table).dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    if mismatches := [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]:
        raise SchemaError(f"in {table}, {'; '.join(mismatches)}")
    return df


def is_compatible_type(field: StructField, actual: DataType) -> bool:
    """Return whether ``actual`` is allowed for ``field``. Decimal fields also accept doubles; timestamps, any type."""
    if isinstance(field.dataType, DecimalType):
        return isinstance(actual, DecimalType | DoubleType)
    return isinstance(field.dataType, TimestampType) or actual == field.dataType


def enforce_schema(
    df: DataFrame, schema: StructType, non_nullable: Iterable[str], table: str
) -> DataFrame:
    """Cast a cleaned ``df`` to ``schema``. A missing or incompatible column raises ``SchemaError`` immediately.

    A null in a ``non_nullable`` column, or a value that cannot be cast, fails the job that evaluates the
    result. This rejects an invalid write without a separate validation pass.
    """
    require_columns(df, schema.names, table)
    exprs = {}
    for field in schema:
        name, actual, expected = (
            field.name,
            df.schema[field.name].dataType,
            field.dataType.simpleString(),
        )
        if not is_compatible_type(field, actual):
            raise SchemaError(
                f"in {table}, {name} is {actual.simpleString()}, not {expected}"
            )
        if actual != field.dataType:
            value_expr = (
                f"nanvl({name}, NULL)" if isinstance(actual, DoubleType) else name
            )
            error_expr = f"raise_error('in {table}, a {name} does not fit {expected}')"
            exprs[name] = (
                f"if({value_expr} IS NULL, NULL, coalesce(try_cast({name} AS {expected}), {error_expr}))"
            )
    for name in non_nullable:
        exprs[name] = (
            f"coalesce({exprs.get(name, name)}, raise_error('in {table}, a {name} is null'))"
        )
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``data_type``, ``n_rows`` and ``n_filled`` (non-null count) per column, in one scan."""
    column_stats = ", ".join(
        f"struct('{name}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows, count({name}) AS n_filled)"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"array({column_stats}) AS profile").selectExpr(
        "inline(profile)"
    )
