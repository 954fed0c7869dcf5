"""Streaming upserts into the warehouse.

Each stored row tracks its source delivery and is only overwritten by a later one. The result is therefore
independent of arrival order, late data is always accepted, and replaying a micro-batch is idempotent.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcube.etl.cleaning import stamp, prepare_valid_facts, filter_valid_members
from starcube.etl.deliveries import (
    from_exports,
    prepare_landed_facts,
    prepare_landed_members,
)
from starcube.etl.loading import record_rejections, validate
from starcube.operators.tuning import spread
from starcube.sinks.warehouse import Warehouse
from starcube.sources.exports import DEFAULT_FORMAT, ExportFormat, read_manifest_exports
from starcube.streaming.runner import StreamOptions, for_each_batch, stream_manifests


def upsert_fact_stream(
    raw_facts: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Upsert the valid rows from a stream of raw facts."""

    def upsert_batch(batch: DataFrame) -> None:
        warehouse.facts.enqueue(
            stamp(
                prepare_valid_facts(prepare_landed_facts(spread(batch))),
                datetime.now(UTC),
            )
        )
        warehouse.merge_pending_facts(options.merge_every)

    return for_each_batch(raw_facts, upsert_batch, options)


def upsert_member_stream(
    raw_members: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Upsert each valid row from a stream of raw members into the dimension for its section."""

    def upsert_batch(batch: DataFrame) -> None:
        warehouse.members.enqueue(
            stamp(
                filter_valid_members(prepare_landed_members(batch)), datetime.now(UTC)
            )
        )
        warehouse.merge_pending_members(options.merge_every)

    return for_each_batch(raw_members, upsert_batch, options)


def watch_export_folder(
    folder: str,
    warehouse: Warehouse,
    options: StreamOptions,
    file_format: ExportFormat = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Validate and load exports as they arrive, recording rejected exports in ``warehouse.rejections``.

    An export is picked up once a manifest lists it, so producers must write the manifest after both data files.
    """

    def load_batch(manifests: DataFrame) -> None:
        batch = validate(
            from_exports(read_manifest_exports(manifests, folder, file_format)),
            datetime.now(UTC),
        )
        record_rejections(batch, warehouse)
        if batch.n_passed:
            warehouse.members.enqueue(batch.members)
            warehouse.facts.enqueue(batch.facts)
            warehouse.merge_pending_members(options.merge_every)
            warehouse.merge_pending_facts(options.merge_every)

    return for_each_batch(
        stream_manifests(warehouse.spark, folder, options), load_batch, options
    )
