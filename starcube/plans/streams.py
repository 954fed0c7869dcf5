"""Streaming jobs that process the available input in the data folder and return their output tables.

When rerun with the same ``target``, a job resumes from its checkpoint and reads only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.analytics.selection import total
from starcube.model import PERIOD, REGION
from starcube.operators.tuning import bounded_tasks
from starcube.plans.inputs import open_seeded_warehouse
from starcube.scratch import scratch_path
from starcube.sinks.keyed_table import KeyedTable
from starcube.sources.archive import resolve_export_folder
from starcube.sources.tables import read_star
from starcube.streaming.archive import archive_fact_stream, open_fact_archive
from starcube.streaming.quality import (
    StreamingForeignKeyValidator,
    open_daily_quality_table,
    monitor_quality,
)
from starcube.streaming.runner import (
    StreamOptions,
    stream_raw_facts,
    stream_raw_members,
)
from starcube.streaming.shopping import LiveShoppingReport
from starcube.streaming.upserts import (
    upsert_fact_stream,
    upsert_member_stream,
    watch_export_folder,
)


def stream_export_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest exports as they arrive in a folder, then aggregate the fact table by region and period."""
    target, options = _resolve_target_and_options(spark, target, "exports")
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    watch_export_folder(
        resolve_export_folder(spark, data_dir), warehouse, options
    ).awaitTermination()
    warehouse.merge_pending_members()
    warehouse.merge_pending_facts()
    grouped_facts = warehouse.facts.read().groupBy(REGION.column, PERIOD.column)
    return grouped_facts.agg(
        F.count("*").alias("n_facts"), total("trips_yearly", "total_trips")
    )


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert landed facts as they arrive, without letting late or replayed rows overwrite newer values."""
    target, options = _resolve_target_and_options(spark, target, "facts")
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    with bounded_tasks(spark):
        upsert_fact_stream(
            stream_raw_facts(spark, data_dir, options), warehouse, options
        ).awaitTermination()
    warehouse.merge_pending_facts()
    return _read_with_source_row_id(warehouse.facts)


def stream_dimension_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert streaming members into the six dimensions, handling out-of-order arrival."""
    target, options = _resolve_target_and_options(spark, target, "members")
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    upsert_member_stream(
        stream_raw_members(spark, data_dir, options), warehouse, options
    ).awaitTermination()
    warehouse.merge_pending_members()
    return _read_with_source_row_id(warehouse.members)


def stream_clean_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean each landed fact and append it to an archive exactly once."""
    target, options = _resolve_target_and_options(spark, target, "archive")
    archive = open_fact_archive(spark, f"{target}/fact_archive")
    with bounded_tasks(spark):
        archive_fact_stream(
            stream_raw_facts(spark, data_dir, options), archive, options
        ).awaitTermination()
    return archive.read()


def stream_quality_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track landed fact quality by issue date: row counts, missing codes, and withheld and unparseable values."""
    target, options = _resolve_target_and_options(spark, target, "quality")
    quality_table = open_daily_quality_table(spark, f"{target}/daily_quality")
    monitor_quality(
        stream_raw_facts(spark, data_dir, options), quality_table, options
    ).awaitTermination()
    return quality_table.read()


def stream_shopping_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the shopping trips report as revisions arrive."""
    target, options = _resolve_target_and_options(spark, target, "shopping")
    report = LiveShoppingReport(
        spark, read_star(spark, data_dir), f"{target}/shopping_report"
    )
    with bounded_tasks(spark):
        report.start(
            stream_raw_facts(spark, data_dir, options), options
        ).awaitTermination()
    return report.read()


def stream_foreign_key_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check fact foreign keys against streaming members from the same delivery and return facts still unmatched."""
    target, options = _resolve_target_and_options(spark, target, "foreign_keys")
    validator = StreamingForeignKeyValidator(spark, f"{target}/foreign_keys")
    facts = stream_raw_facts(spark, data_dir, options)
    members = stream_raw_members(spark, data_dir, options)
    validator.start(facts, members, options).awaitTermination()
    return validator.waiting_facts()


def _resolve_target_and_options(
    spark: SparkSession, target: str | None, stream_name: str
) -> tuple[str, StreamOptions]:
    target = target or scratch_path(spark, "warehouse")
    return target, StreamOptions(checkpoint=f"{target}/checkpoints/{stream_name}")


def _read_with_source_row_id(table: KeyedTable) -> DataFrame:
    return (
        table.read_with_lineage()
        .selectExpr(*table.columns, "source_id AS source_row_id")
        .drop("ingested_at")
    )
