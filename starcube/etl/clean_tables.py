"""Validation and loading of typed, already cleaned tables from any source. Data is not cleaned or coerced to pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starcube.etl.validation import ValidationError
from starcube.functions.text import lookup_value
from starcube.model import (
    DIMENSIONS,
    FACT_TABLE,
    MEASURE_COLUMNS,
    STAR_SCHEMAS,
    STAR_TABLES,
)
from starcube.operators.constraints import enforce_schema, is_compatible_type
from starcube.operators.reshape import explode_variants, union_all
from starcube.sinks.warehouse import Warehouse
from starcube.sources.tables import StarSchema

_NULLABLE_COLUMNS = (*MEASURE_COLUMNS, "description")
_VIOLATION_COUNT_COLUMNS = ("n_null", "n_repeated", "n_unknown")


def check_star(star: StarSchema) -> DataFrame:
    """Validate a star schema and return one row per model ``table_name`` and ``column_name``, with a ``passed`` flag.

    ``schema_status`` is ``missing``, ``mistyped`` or ``ok``. ``n_null`` counts NOT NULL violations, ``n_repeated``
    counts member keys that have duplicates, and ``n_unknown`` counts facts whose code has no matching dimension key.
    Extra columns and empty tables are allowed.
    """
    tables = {name: star.table(name) for name in STAR_TABLES}
    return (
        union_all(
            [
                *(_profile_columns(name, df) for name, df in tables.items()),
                _count_key_violations(tables),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.max("schema_status").alias("schema_status"),
            *(F.zeroifnull(F.sum(c)).alias(c) for c in _VIOLATION_COUNT_COLUMNS),
        )
        .withColumn(
            "passed",
            F.expr(
                f"schema_status = 'ok' AND {' + '.join(_VIOLATION_COUNT_COLUMNS)} = 0"
            ),
        )
    )


def require_valid_star(star: StarSchema) -> None:
    """Raise ``ValidationError`` unless ``check_star`` passes. The error lists every failed column, dimensions first."""
    failures = (
        check_star(star).where("NOT passed").take(sum(map(len, STAR_SCHEMAS.values())))
    )
    failures.sort(key=lambda row: (STAR_TABLES.index(row.table_name), row.column_name))
    messages = (
        f"{row.table_name}.{row.column_name}: schema {row.schema_status}"
        + "".join(f", {c} {row[c]}" for c in _VIOLATION_COUNT_COLUMNS)
        for row in failures
    )
    if failures:
        raise ValidationError("\n".join(messages))


def load_clean_tables(star: StarSchema, warehouse: Warehouse) -> None:
    """Copy clean tables into a warehouse if all pass validation, keeping one arbitrary row per ``fact_id``."""
    require_valid_star(star)
    tables = {
        name: enforce_schema(star.table(name), schema, [], name).select(*schema.names)
        for name, schema in STAR_SCHEMAS.items()
    }
    tables[FACT_TABLE] = tables[FACT_TABLE].dropDuplicates(["fact_id"])
    warehouse.copy_from(StarSchema(tables.__getitem__))


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    def build_profile_expr(expected_field: StructField) -> str:
        name = expected_field.name
        status = "missing"
        n_null = "0L"
        if name in df.columns:
            status = (
                "ok"
                if is_compatible_type(expected_field, df.schema[name].dataType)
                else "mistyped"
            )
            n_null = "0L" if name in _NULLABLE_COLUMNS else f"count_if({name} IS NULL)"
        return f"struct('{name}' AS column_name, '{status}' AS schema_status, {n_null} AS n_null)"

    profile = df.selectExpr(
        "count(*)",
        f"array({', '.join(map(build_profile_expr, STAR_SCHEMAS[table_name]))}) AS profile",
    )
    return profile.selectExpr(f"'{table_name}' AS table_name", "inline(profile)")


def _count_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Count duplicate dimension keys and unmatched fact codes, aggregating a union to avoid a skewed join."""

    def string_or_null(df: DataFrame, column: str) -> str:
        return f"string({column if column in df.columns else 'NULL'})"

    facts = tables[FACT_TABLE]
    code_structs = ", ".join(
        f"struct('{dim.table}' AS dimension, {string_or_null(facts, dim.column)} AS code)"
        for dim in DIMENSIONS
    )
    key_dfs = [facts.selectExpr(f"inline(array({code_structs}))", "true AS is_use")] + [
        df.selectExpr(
            f"'{name}' AS dimension",
            f"{string_or_null(df, 'member_key')} AS code",
            "false AS is_use",
        ).dropna()
        for name, df in tables.items()
        if name != FACT_TABLE
    ]
    count_exprs = F.expr("count_if(is_use) AS used"), F.expr(
        "count_if(NOT is_use) AS listed"
    )
    dimension_labels = {"table_name": "dimension", "column_name": F.lit("member_key")}
    foreign_keys = {dim.table: dim.column for dim in DIMENSIONS}
    fact_labels = {
        "table_name": F.lit(FACT_TABLE),
        "column_name": lookup_value("dimension", foreign_keys),
    }
    violations = [
        dimension_labels
        | {"n_repeated": F.expr("bigint(listed > 1)"), "n_unknown": F.expr("0L")},
        fact_labels
        | {"n_repeated": F.expr("0L"), "n_unknown": F.expr("if(listed = 0, used, 0L)")},
    ]
    return (
        union_all(key_dfs)
        .groupBy("dimension", "code")
        .agg(*count_exprs)
        .select(explode_variants(violations))
    )
