"""Input readers and warehouse setup shared by the predefined jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starcube.etl.cleaning import prepare_valid_facts, filter_valid_members
from starcube.etl.deliveries import (
    Deliveries,
    from_landed_rows,
    prepare_landed_facts,
    prepare_landed_members,
)
from starcube.scratch import scratch_path
from starcube.sinks.warehouse import Warehouse
from starcube.sources.archive import BOTH_FILES, resolve_export_folder
from starcube.sources.exports import (
    DEFAULT_FORMAT,
    ExportFormat,
    Exports,
    read_export_folder,
)
from starcube.sources.tables import read_raw_facts, read_raw_members, read_star

# Default audit timestamp. It is fixed to keep job results reproducible.
DEFAULT_RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def read_delivered_exports(
    spark: SparkSession,
    data_dir: str,
    file_format: ExportFormat = DEFAULT_FORMAT,
    needed: Sequence[str] = BOTH_FILES,
) -> Exports:
    return read_export_folder(
        spark, resolve_export_folder(spark, data_dir, needed), file_format
    )


def read_landed_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return from_landed_rows(
        read_raw_members(spark, data_dir), read_raw_facts(spark, data_dir)
    )


def read_valid_landed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_valid_facts(prepare_landed_facts(read_raw_facts(spark, data_dir)))


def read_valid_landed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_members(
        prepare_landed_members(read_raw_members(spark, data_dir))
    )


def open_seeded_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
) -> Warehouse:
    """Open a warehouse at ``target`` (a scratch directory by default), seeded with the star schema in ``data_dir``."""
    return Warehouse(
        spark,
        target or scratch_path(spark, "warehouse"),
        read_star(spark, data_dir),
        namespace,
    )
