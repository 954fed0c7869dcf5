"""Cleaning of incoming dimension members and facts. Every step is a projection or a filter, so none needs a shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions.figures import overflows_type, extract_numeric_strings
from starcube.functions.text import (
    any_of,
    lookup_value,
    null_if_placeholder,
    strip,
    surrogate_key,
)
from starcube.model import (
    CODE_COLUMNS,
    DIMENSIONS,
    FACT_HEADERS,
    FACT_SCHEMA,
    MEASURE_COLUMNS,
    MAX_KEY_LENGTH,
    MAX_TITLE_LENGTH,
    MEASURES,
    MEMBER_HEADERS,
)
from starcube.operators.reshape import with_elements
from starcube.operators.tuning import filter_without_pushdown


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal column. Naive datetimes are treated as UTC."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def stamp(rows: DataFrame, run_at: datetime) -> DataFrame:
    """Add the ``ingested_at`` audit timestamp."""
    return rows.withColumn("ingested_at", timestamp_literal(run_at))


def strip_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert the given columns to stripped strings, ignoring missing columns. Floating-point NaN becomes null."""
    dtypes = dict(rows.dtypes)
    exprs = {
        name: (
            f"nanvl({name}, NULL)" if dtypes.get(name) in ("float", "double") else name
        )
        for name in columns
    }
    return rows.withColumns(
        {name: strip(expr) for name, expr in exprs.items() if name in dtypes}
    )


def route_sections(members: DataFrame) -> DataFrame:
    """Filter to the six dimension sections and add each row's target ``table_name``."""
    table_by_section = {dimension.header: dimension.table for dimension in DIMENSIONS}
    dimension_members = members.where(F.col("section_name").isin(*table_by_section))
    return dimension_members.withColumn(
        "table_name", lookup_value("section_name", table_by_section)
    )


def rename_member_columns(members: DataFrame) -> DataFrame:
    return members.withColumnsRenamed(MEMBER_HEADERS)


def clean_member_text(members: DataFrame) -> DataFrame:
    """Strip the key, title and description, and replace missing-value placeholders with null."""
    columns = [
        column for column in members.columns if column in MEMBER_HEADERS.values()
    ]
    return strip_columns(members, columns).withColumns(
        {column: null_if_placeholder(column) for column in columns}
    )


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty and single-space strings with null in every string column."""
    string_cols = {
        name: F.col("`" + name.replace("`", "``") + "`")
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    return rows.withColumns(
        {name: F.when(~col.isin("", " "), col) for name, col in string_cols.items()}
    )


def clean_dimension(members: DataFrame, run_at: datetime) -> DataFrame:
    """Clean dimension members, accepting source headers or warehouse column names. Other columns pass through."""
    return (
        members.transform(rename_member_columns)
        .transform(clean_member_text)
        .transform(blanks_to_null)
        .transform(stamp, run_at)
    )


def filter_valid_members(members: DataFrame) -> DataFrame:
    """Keep cleaned members whose key and title are non-null and within the dimension table's length limits."""
    has_valid_lengths = f"length(member_key) <= {MAX_KEY_LENGTH} AND length(title) <= {MAX_TITLE_LENGTH}"
    return filter_without_pushdown(members, F.expr(has_valid_lengths))


def rename_fact_columns(facts: DataFrame) -> DataFrame:
    """Rename the twelve standard columns to warehouse names, ignoring case as landed tables use lowercase headers."""
    column_mapping = {header.lower(): column for header, column in FACT_HEADERS.items()}
    return facts.toDF(
        *(column_mapping.get(column.lower(), column) for column in facts.columns)
    )


def strip_codes(facts: DataFrame) -> DataFrame:
    """Rename raw fact columns to their warehouse names and strip the dimension codes."""
    return strip_columns(rename_fact_columns(facts), CODE_COLUMNS)


def strip_facts(facts: DataFrame) -> DataFrame:
    """Apply ``strip_codes`` and normalize measures to numeric strings. Run this before the other fact transforms.

    Suppressed, provisional and unparseable measures have no numeric value and become null.
    """
    facts = strip_codes(facts)
    measure_types = {
        name: dtype for name, dtype in facts.dtypes if name in MEASURE_COLUMNS
    }
    string_exprs = [
        name if dtype == "string" else f"string({name})"
        for name, dtype in measure_types.items()
    ]
    return (
        with_elements(facts, extract_numeric_strings(string_exprs), measure_types)
        if string_exprs
        else facts
    )


def add_fact_id(facts: DataFrame) -> DataFrame:
    return facts.withColumn("fact_id", surrogate_key(CODE_COLUMNS))


def parse_figures(facts: DataFrame) -> DataFrame:
    """Cast the measures of stripped facts to double, without rounding."""
    return facts.withColumns(
        {
            name: F.expr(f"try_cast({name} AS double)")
            for name in facts.columns
            if name in MEASURE_COLUMNS
        }
    )


def parse_with_symbols(facts: DataFrame) -> DataFrame:
    """Strip and parse raw facts and add ``is_oversize``. Null measures keep their text in ``<measure>_symbol``."""
    symbol_cols = {f"{name}_symbol": F.col(name) for name in MEASURE_COLUMNS}
    stripped = strip_facts(rename_fact_columns(facts).withColumns(symbol_cols))
    parsed = parse_figures(stripped.withColumn("is_oversize", has_measure_overflow()))
    return parsed.withColumns(
        {
            name: F.when(measure.isNull(), strip(name))
            for name, measure in symbol_cols.items()
        }
    )


def round_figures(facts: DataFrame) -> DataFrame:
    """Cast the measures of stripped facts to storage types, rounding half away from zero. Overflows become null."""
    casts = {
        measure.column: f"try_cast({measure.column} AS {measure.stored_type.simpleString()})"
        for measure in MEASURES
    }
    return facts.withColumns({name: F.expr(cast) for name, cast in casts.items()})


def keep_model_columns(facts: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Select the columns in ``also``, followed by the available fact table columns in schema order."""
    available_columns = set(facts.columns)
    return facts.select(
        *also, *(column for column in FACT_SCHEMA.names if column in available_columns)
    )


def clean_facts(facts: DataFrame, also: Iterable[str] = ()) -> DataFrame:
    """Clean the codes of raw facts, parse measures without rounding and add the surrogate key. No rows are dropped."""
    return (
        facts.transform(strip_facts)
        .transform(parse_figures)
        .transform(add_fact_id)
        .transform(keep_model_columns, also)
    )


def to_storage_format(facts: DataFrame) -> DataFrame:
    """Cast the measures of stripped facts to their storage types and add the surrogate key."""
    return facts.transform(round_figures).transform(add_fact_id)


def has_all_codes() -> Column:
    """Return a predicate that is true when all codes of a stripped fact are non-null and non-empty."""
    return F.expr(" AND ".join(f"({code} <> '') IS TRUE" for code in CODE_COLUMNS))


def overflow_flags() -> list[Column]:
    """Return one flag per measure of a stripped fact, in schema order, that is true on storage type overflow."""
    return [overflows_type(measure.column, measure.stored_type) for measure in MEASURES]


def has_measure_overflow() -> Column:
    return any_of(overflow_flags())


def prepare_valid_facts(facts: DataFrame) -> DataFrame:
    """Convert stripped facts to storage format, dropping rows with missing or overlong codes or measure overflow."""
    has_valid_codes = F.expr(
        " AND ".join(
            f"length({code}) BETWEEN 1 AND {MAX_KEY_LENGTH}" for code in CODE_COLUMNS
        )
    )
    return to_storage_format(
        filter_without_pushdown(facts, has_valid_codes & ~has_measure_overflow())
    )
