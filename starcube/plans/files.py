"""Jobs that read the export files without loading them into the warehouse.

Jobs that accept a ``report`` path write a new Parquet table there, listing every skipped file or section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.etl import extraction, validation
from starcube.etl.deliveries import from_exports
from starcube.plans.inputs import read_delivered_exports
from starcube.sources.archive import FACTS, METADATA
from starcube.sources.exports import DEFAULT_FORMAT, ExportFormat


def extract_summary(
    spark: SparkSession,
    data_dir: str,
    file_format: ExportFormat = DEFAULT_FORMAT,
    report: str | None = None,
) -> DataFrame:
    """Count the sections, members and fact records of every export."""
    return extraction.summarize_exports(
        read_delivered_exports(spark, data_dir, file_format), report
    )


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    file_format: ExportFormat = DEFAULT_FORMAT,
    report: str | None = None,
) -> DataFrame:
    """Read all fact files into one table of raw strings, using each file's own header and delimiter."""
    return extraction.extract_raw_facts(
        read_delivered_exports(spark, data_dir, file_format, [FACTS]), report
    )


def csv_infer_types(
    spark: SparkSession, data_dir: str, file_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Infer the column types of each fact file from all of its values."""
    return extraction.infer_column_types(
        read_delivered_exports(spark, data_dir, file_format, [FACTS]).parse_facts()
    )


def fact_files_conform(
    spark: SparkSession,
    data_dir: str,
    file_format: ExportFormat = DEFAULT_FORMAT,
    report: str | None = None,
) -> DataFrame:
    """Conform fact files with different layouts to the model's schema."""
    return extraction.extract_conformed_facts(
        read_delivered_exports(spark, data_dir, file_format, [FACTS]), report
    )


def section_split(
    spark: SparkSession, data_dir: str, file_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Split the metadata files at their section markers and report each section's row and column counts."""
    return extraction.profile_sections(
        read_delivered_exports(spark, data_dir, file_format, [METADATA])
    )


def section_tables(
    spark: SparkSession,
    data_dir: str,
    file_format: ExportFormat = DEFAULT_FORMAT,
    report: str | None = None,
) -> DataFrame:
    """Parse all sections of the metadata files and return one row per field."""
    return extraction.section_fields(
        read_delivered_exports(spark, data_dir, file_format, [METADATA]), report
    )


def dimension_extract(
    spark: SparkSession, data_dir: str, file_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Extract the cleaned members of the six dimensions from the metadata files."""
    return extraction.extract_dimension_members(
        read_delivered_exports(spark, data_dir, file_format, [METADATA])
    )


def check_required_columns(
    spark: SparkSession, data_dir: str, file_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Report schema drift as missing and extra columns. Only missing columns block a load."""
    return extraction.detect_schema_drift(
        read_delivered_exports(spark, data_dir, file_format)
    )


def export_faults(
    spark: SparkSession, data_dir: str, file_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Count all violations that block each export from loading, so that the provider can fix them in one pass."""
    violations = validation.count_violations(
        from_exports(read_delivered_exports(spark, data_dir, file_format))
    )
    return violations.withColumnRenamed("delivery_id", "export_id")


def dataset_catalog(
    spark: SparkSession, data_dir: str, file_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """List the published datasets with the latest version of each."""
    return extraction.build_dataset_catalog(
        read_delivered_exports(spark, data_dir, file_format, [METADATA])
    )


def measure_catalog(
    spark: SparkSession, data_dir: str, file_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """List each export's measure definitions, so that unit changes can be detected before values are combined."""
    return extraction.build_measure_catalog(
        read_delivered_exports(spark, data_dir, file_format, [METADATA])
    )
