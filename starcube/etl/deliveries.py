"""A common representation for deliveries from files, landed rows or DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.etl.cleaning import (
    clean_member_text,
    timestamp_literal,
    rename_member_columns,
    route_sections,
    strip_facts,
)
from starcube.functions.text import string_array_literal
from starcube.model import (
    DIMENSION_HEADERS,
    FACT_HEADERS,
    FACT_TABLE,
    MEMBER_HEADERS,
    RAW_MEMBERS_SCHEMA,
    STAR_TABLES,
)
from starcube.operators.constraints import SchemaError, require_columns
from starcube.operators.counting import count_distinct_ids_by_bucket
from starcube.operators.reshape import union_all
from starcube.scratch import materialize, materialize_large
from starcube.sources.delimited_tables import missing_headers
from starcube.sources.exports import Exports

ROWS = "rows"


@dataclass(frozen=True)
class Deliveries:
    """A batch of deliveries, each identified by ``delivery_id``.

    ``members`` are cleaned and have a ``table_name``; ``facts`` are stripped. Both include the load order columns.
    ``findings`` (``delivery_id``, ``table_name``, ``finding``, ``n``) holds metadata collected from the source:
    it lists every delivery, its fact row count (``rows``) and any file layout errors.
    """

    members: DataFrame
    facts: DataFrame
    findings: DataFrame


def prepare_landed_members(raw_members: DataFrame) -> DataFrame:
    """Clean the landed rows of the dimension sections and add load order columns. Supports streaming DataFrames."""
    return _with_load_order(clean_member_text(route_sections(raw_members)))


def prepare_landed_facts(raw_facts: DataFrame) -> DataFrame:
    """Strip landed facts and add load order columns. Supports streaming DataFrames."""
    return _with_load_order(strip_facts(raw_facts))


def _with_load_order(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "row_id AS source_id", "0L AS record_no")


def deduplicate_landed_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``row_id`` and ``columns`` and deduplicate. Assumes duplicates of a row are identical in all columns."""
    return df.select(*dict.fromkeys(("row_id", *columns))).distinct()


def from_landed_rows(raw_members: DataFrame, raw_facts: DataFrame) -> Deliveries:
    """Build deliveries from landed rows.

    Duplicate facts are retained: they do not affect validation results, and the upsert deduplicates them.
    """
    fact_counts = count_distinct_ids_by_bucket(
        raw_facts, ["delivery_id"], "row_id", "n"
    )
    member_delivery_ids = raw_members.select("delivery_id").distinct()
    findings = union_all([fact_counts, member_delivery_ids]).selectExpr(
        "*", f"'{FACT_TABLE}' AS table_name", f"'{ROWS}' AS finding"
    )
    members = prepare_landed_members(
        deduplicate_landed_rows(raw_members, RAW_MEMBERS_SCHEMA.names)
    )
    return Deliveries(members, prepare_landed_facts(raw_facts), findings)


def from_frames(
    sections: Mapping[str, DataFrame], facts: DataFrame, issued_at: datetime
) -> Deliveries:
    """Build a single delivery with ID 0 from DataFrames that use source headers. Non-dimension sections are skipped.

    Raises ``SchemaError`` if a dimension or a standard column is missing. For duplicate fact keys, the last row
    in DataFrame order takes precedence.
    """
    if missing_sections := [name for name in DIMENSION_HEADERS if name not in sections]:
        raise SchemaError(f"missing sections: {', '.join(missing_sections)}")

    def to_raw_records(df: DataFrame, headers: Iterable[str], name: str) -> DataFrame:
        string_exprs = (f"string({header}) AS {header}" for header in headers)
        order_exprs = (
            "0L AS delivery_id",
            "0L AS source_id",
            "monotonically_increasing_id() AS record_no",
        )
        records = require_columns(df, headers, name).selectExpr(
            *string_exprs, *order_exprs, f"'{name}' AS section_name"
        )
        return records.withColumn("issued_at", timestamp_literal(issued_at))

    members = union_all(
        to_raw_records(sections[name], MEMBER_HEADERS, name)
        for name in DIMENSION_HEADERS
    )
    facts = materialize(
        strip_facts(to_raw_records(facts, FACT_HEADERS, FACT_TABLE)), "facts"
    )
    row_count_exprs = (
        "0L AS delivery_id",
        f"'{FACT_TABLE}' AS table_name",
        f"'{ROWS}' AS finding",
        "count(*) AS n",
    )
    members = clean_member_text(rename_member_columns(route_sections(members)))
    return Deliveries(members, facts, facts.selectExpr(*row_count_exprs))


def from_exports(exports: Exports) -> Deliveries:
    """Build deliveries from exports.

    Files are parsed once into scratch tables, so the load writes the same data that was validated.
    """
    sections = route_sections(
        exports.parse_metadata(DIMENSION_HEADERS, MEMBER_HEADERS).where(
            "status <> 'repeat'"
        )
    )
    fact_files = exports.parse_facts(FACT_HEADERS).withColumn(
        "table_name", F.lit(FACT_TABLE)
    )
    members = materialize_large(
        clean_member_text(_conform(sections, MEMBER_HEADERS)), "members"
    )
    facts = materialize_large(strip_facts(_conform(fact_files, FACT_HEADERS)), "facts")

    summary_columns = ["delivery_id", "table_name", "layout", "n_rows"]
    table_summaries = union_all(
        staged.where("record_no = 0").select(*summary_columns)
        for staged in (members, facts)
    )
    findings = (
        get_expected_tables(exports)
        .withColumnRenamed("export_id", "delivery_id")
        .join(table_summaries, ["delivery_id", "table_name"], "left")
        .selectExpr(
            "delivery_id",
            "table_name",
            f"if(n_rows IS NULL, 'absent', coalesce(layout, '{ROWS}')) AS finding",
            f"if(n_rows IS NULL OR layout IS NOT NULL, 1, if(table_name = '{FACT_TABLE}', n_rows, 0)) AS n",
        )
    )
    manifest_errors = exports.manifest_faults.selectExpr(
        "export_id AS delivery_id",
        "concat('manifest line ', bad_line) AS table_name",
        "'broken' AS finding",
        "1L AS n",
    )
    return Deliveries(
        members.where("record_no > 0"),
        facts.where("record_no > 0"),
        findings.unionByName(manifest_errors),
    )


def get_expected_tables(exports: Exports) -> DataFrame:
    """Return ``export_id`` and ``table_name`` for the seven tables required in each export."""
    return exports.index.select(
        "export_id", F.explode(string_array_literal(STAR_TABLES)).alias("table_name")
    )


def _conform(parsed: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Project records to the standard columns. Record 0 of each table reports any layout error in ``layout``."""
    has_missing_columns = F.size(missing_headers(headers)) > 0
    layout_error = F.when(F.expr("status = 'broken'"), "broken").when(
        has_missing_columns, "missing_columns"
    )
    return parsed.withColumn(
        "layout", F.when(F.expr("record_no = 0"), layout_error)
    ).selectExpr(
        "export_id AS delivery_id",
        "issued_at",
        "export_id AS source_id",
        "record_no",
        "table_name",
        "layout",
        "n_rows",
        *headers.values(),
    )
