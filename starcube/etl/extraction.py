"""Extraction of records, file layouts and dataset metadata from export files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.etl.cleaning import (
    clean_facts,
    clean_member_text,
    route_sections,
    strip_columns,
)
from starcube.etl.deliveries import get_expected_tables
from starcube.functions.delimited import field_text
from starcube.functions.figures import is_number
from starcube.functions.text import strip, string_array_literal
from starcube.model import DIMENSION_HEADERS, FACT_HEADERS, FACT_TABLE, MEMBER_HEADERS
from starcube.operators.reshape import explode_variants, union_all
from starcube.operators.tuning import filter_without_pushdown
from starcube.operators.upsert import deduplicate_by_key
from starcube.scratch import materialize, scratch_path
from starcube.sources.delimited_tables import (
    missing_headers,
    select_records,
    select_tables,
)
from starcube.sources.exports import Exports

log = logging.getLogger(__name__)

# Ordered from narrowest to widest: a column is inferred as the widest type that any of its values needs.
_COLUMN_TYPES = ["empty", "long", "double", "string"]


def _report(exports: Exports, errors: DataFrame, path: str | None) -> None:
    """Write errors (``export_id``, ``table_name``, ``problem``) to ``path`` or scratch space, and log a summary."""
    manifest_errors = exports.manifest_faults.selectExpr(
        "export_id", "'manifest' AS table_name", "'broken' AS problem"
    )
    spark = errors.sparkSession
    path = path or scratch_path(spark, "problems")
    errors.where("problem IS NOT NULL").select(*manifest_errors.columns).unionByName(
        manifest_errors
    ).write.parquet(path)
    if n_errors := spark.read.schema(manifest_errors.schema).parquet(path).count():
        log.warning(
            "%d files or sections could not be read; all are listed in %s",
            n_errors,
            path,
        )


def _find_fact_file_errors(exports: Exports, fact_files: DataFrame) -> DataFrame:
    """Return the ``problem`` of each file in ``fact_files``, plus an ``absent`` row for each missing fact file."""
    missing_files = exports.index.where("NOT has_facts").selectExpr(
        "export_id", "'absent' AS problem"
    )
    return union_all(
        [fact_files.select("export_id", "problem"), missing_files]
    ).withColumn("table_name", F.lit(FACT_TABLE))


def _find_section_errors(exports: Exports, sections: DataFrame) -> DataFrame:
    malformed_sections = sections.where("status = 'broken'").selectExpr(
        "export_id", "section_name", "status"
    )
    missing_files = exports.index.where("NOT has_metadata").selectExpr(
        "export_id", "'metadata'", "'absent'"
    )
    return malformed_sections.union(missing_files).toDF(
        "export_id", "table_name", "problem"
    )


def read_valid_fact_files(
    exports: Exports,
    columns: Mapping[str, str],
    required_headers: Iterable[str] = (),
    also: Iterable[str] = (),
    report: str | None = None,
) -> DataFrame:
    """Read ``columns`` and ``also`` from the well-formed fact files that have all ``required_headers``.

    Files are parsed once. Skipped files are listed in a new table at ``report``.
    """
    has_missing_columns = F.size(missing_headers(required_headers)) > 0
    error = (
        F.when(F.col("status") == "broken", "broken")
        .when(has_missing_columns, "missing_columns")
        .alias("problem")
    )
    parsed = exports.parse_facts(columns).select(
        "export_id", "record_no", *columns.values(), *also, error
    )
    records = materialize(parsed, "records")
    _report(
        exports, _find_fact_file_errors(exports, records.where("record_no = 0")), report
    )
    return records.where("record_no > 0 AND problem IS NULL").drop("problem")


def extract_raw_facts(exports: Exports, report: str | None = None) -> DataFrame:
    """Extract the twelve standard columns from well-formed fact files as raw strings."""
    return read_valid_fact_files(
        exports, {header: header.lower() for header in FACT_HEADERS}, report=report
    )


def extract_records_with_codes(
    exports: Exports, also: Iterable[str] = (), report: str | None = None
) -> DataFrame:
    """Extract the standard columns from well-formed fact files that have all six code columns."""
    return read_valid_fact_files(exports, FACT_HEADERS, DIMENSION_HEADERS, also, report)


def extract_conformed_facts(exports: Exports, report: str | None = None) -> DataFrame:
    """Extract cleaned facts from files of any layout. Non-model columns are dropped and missing measures are null."""
    return clean_facts(
        extract_records_with_codes(exports, report=report),
        also=["export_id", "record_no"],
    )


def infer_column_types(parsed: DataFrame) -> DataFrame:
    """Infer the type of each column in each well-formed file from all of its values."""
    value = F.col("value")
    type_index = (
        F.when(value.isNull(), 0)
        .when(value.rlike(r"\A[+-]?\d{1,18}\z"), 1)
        .when(is_number(value), 2)
        .otherwise(3)
    )
    return (
        _explode_fields(parsed.where("status = 'ok'"))
        .withColumn("value", F.when(F.col("record_no") > 0, F.col("field_text")))
        .withColumn("value", strip("value"))
        .groupBy("export_id", "column_no", "column_name")
        .agg(
            F.get(string_array_literal(_COLUMN_TYPES), F.max(type_index)).alias(
                "inferred_type"
            ),
            F.expr("count_if(record_no > 0 AND value IS NULL) AS n_null"),
        )
    )


def profile_sections(exports: Exports) -> DataFrame:
    """Return one row per section marker with the section's column count, row count and parse status."""
    return select_tables(exports.parse_metadata()).selectExpr(
        "export_id",
        "section_no",
        "section_name",
        "size(header) AS n_columns",
        "n_rows",
        "status",
    )


def section_fields(exports: Exports, report: str | None = None) -> DataFrame:
    """Explode well-formed sections to one row per field, with its header. Skipped sections are listed at ``report``."""
    parsed = materialize(
        exports.parse_metadata().drop("issued_at", "section_no", "n_rows"), "sections"
    )
    _report(
        exports, _find_section_errors(exports, parsed.where("record_no = 0")), report
    )
    return _explode_fields(select_records(parsed))


def _explode_fields(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "*", F.posexplode("header").alias("place", "column_name")
    ).select(
        "export_id",
        "section_name",
        "record_no",
        F.expr("place + 1 AS column_no"),
        "column_name",
        F.expr(field_text("get(fields, place)")).alias("field_text"),
    )


def extract_section(
    exports: Exports, section: str, columns: Mapping[str, str]
) -> DataFrame:
    """Extract one section from all exports.

    ``columns`` maps headers to column names. Values are stripped, and empty strings become null.
    """
    stripped = strip_columns(
        select_records(exports.parse_metadata([section], columns)), columns.values()
    )
    value_exprs = (f"nullif({name}, '') AS {name}" for name in columns.values())
    return stripped.selectExpr("export_id", "issued_at", "record_no", *value_exprs)


def extract_dimension_members(exports: Exports) -> DataFrame:
    """Extract cleaned members from the six dimension sections, without validating them."""
    members = route_sections(
        select_records(exports.parse_metadata(DIMENSION_HEADERS, MEMBER_HEADERS))
    )
    return clean_member_text(members).select(
        "export_id", "table_name", "record_no", *MEMBER_HEADERS.values()
    )


def summarize_exports(exports: Exports, report: str | None = None) -> DataFrame:
    """Count sections, members and fact records per export.

    Counts are null for a missing file or a malformed fact file.
    """
    summary_columns = ["export_id", "section_name", "status", "n_rows"]
    sections = materialize(
        select_tables(exports.parse_metadata()).select(*summary_columns), "sections"
    )
    fact_files = materialize(
        select_tables(exports.parse_facts()).selectExpr(
            *summary_columns, "nullif(status, 'ok') AS problem"
        )
    )
    errors = _find_section_errors(exports, sections).unionByName(
        _find_fact_file_errors(exports, fact_files)
    )
    _report(exports, errors, report)

    section_counts = sections.groupBy("export_id").agg(
        F.expr("count_if(status = 'ok') AS n_sections"),
        F.expr("count_if(status = 'broken') AS n_broken_sections"),
        F.expr(
            f"sum(n_rows) FILTER (WHERE status = 'ok' AND section_name IN {DIMENSION_HEADERS}) AS member_rows"
        ),
    )
    fact_counts = fact_files.where("status = 'ok'").selectExpr(
        "export_id", "n_rows AS fact_rows"
    )
    count_exprs = (
        f"if(has_metadata, coalesce({name}, 0), NULL) AS {name}"
        for name in section_counts.columns[1:]
    )
    summary = exports.index.join(section_counts, "export_id", "left").join(
        fact_counts, "export_id", "left"
    )
    return summary.selectExpr("export_id", *count_exprs, "fact_rows")


def detect_schema_drift(exports: Exports) -> DataFrame:
    """Compare each table's header with the standard columns and return its ``missing`` and ``extra`` columns."""
    sections = route_sections(
        select_tables(exports.parse_metadata(DIMENSION_HEADERS)).where(
            "status <> 'repeat'"
        )
    )
    fact_files = select_tables(exports.parse_facts()).withColumn(
        "table_name", F.lit(FACT_TABLE)
    )
    is_fact_file = F.col("table_name") == FACT_TABLE
    expected = F.when(is_fact_file, string_array_literal(FACT_HEADERS)).otherwise(
        string_array_literal(MEMBER_HEADERS)
    )
    actual = F.array_compact(F.coalesce("header", F.array()))
    differences = {
        "missing": F.array_except(expected, actual),
        "extra": F.array_except(actual, expected),
    }
    return (
        get_expected_tables(exports)
        .join(sections.unionByName(fact_files), ["export_id", "table_name"], "left")
        .select(
            "*",
            explode_variants(
                {"issue": F.lit(issue), "names": names}
                for issue, names in differences.items()
            ),
        )
        .selectExpr("export_id", "table_name", "explode(names) AS column_name", "issue")
    )


def build_dataset_catalog(exports: Exports) -> DataFrame:
    """Return one row per published dataset, with metadata from the ``TableInfos`` section of its latest export."""
    columns = {
        "Identifier": "dataset_id",
        "Title": "title",
        "Frequency": "frequency",
        "Modified": "modified",
    }
    table_infos = extract_section(exports, "TableInfos", columns).where("record_no = 1")
    latest = deduplicate_by_key(
        filter_without_pushdown(table_infos, F.isnotnull("dataset_id")),
        keys=["dataset_id"],
        order=["issued_at", "export_id"],
        last=["export_id", "title", "frequency", "modified"],
    )
    is_iso_timestamp = r"modified RLIKE r'\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z'"
    return latest.selectExpr(
        "dataset_id",
        "n_records AS n_exports",
        "export_id AS latest_export_id",
        "title",
        "frequency",
        f"if({is_iso_timestamp}, try_cast(concat(modified, 'Z') AS timestamp_ltz), NULL) AS modified_at",
    )


def build_measure_catalog(exports: Exports) -> DataFrame:
    """Return each export's measure definitions: group, data type, unit and decimal places."""
    columns = {
        "ID": "id",
        "ParentID": "parent_id",
        "Type": "kind",
        "Key": "measure_key",
        "Title": "title",
        "Datatype": "data_type",
        "Unit": "unit",
        "Decimals": "decimals",
    }
    properties = materialize(
        extract_section(exports, "DataProperties", columns), "properties"
    )
    groups = (
        properties.where("kind = 'TopicGroup'")
        .groupBy("export_id", F.col("id").alias("parent_id"))
        .agg(F.min_by("title", "record_no").alias("group_title"))
    )
    return (
        properties.where("kind = 'Topic'")
        .join(groups, ["export_id", "parent_id"], "left")
        .selectExpr(
            "export_id",
            "record_no",
            "measure_key",
            "title",
            "data_type",
            "unit",
            r"if(decimals RLIKE r'\A\d{1,9}\z', try_cast(decimals AS int), NULL) AS n_decimals",
            "group_title",
        )
    )
