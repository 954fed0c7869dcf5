"""Archive every raw fact exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcube.etl.cleaning import clean_facts
from starcube.model import CODE_COLUMNS, MEASURE_COLUMNS
from starcube.sinks.versions import AppendTable
from starcube.streaming.runner import StreamOptions, for_each_batch

_COLUMNS = [
    "row_id bigint, delivery_id bigint, issued_at timestamp, fact_id string",
    *(f"{column} string" for column in CODE_COLUMNS),
    *(f"{measure} double" for measure in MEASURE_COLUMNS),
]


def open_fact_archive(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, ", ".join(_COLUMNS))


def archive_fact_stream(
    raw_facts: DataFrame, archive: AppendTable, options: StreamOptions
) -> StreamingQuery:
    """Clean raw facts and append those whose ``row_id`` is not already in the archive.

    Duplicates can arrive arbitrarily late. Streaming deduplication would need unbounded state to track
    every ID, so each batch is deduplicated against the archive instead.
    """

    def append_batch(batch: DataFrame) -> None:
        archive.append_new(
            clean_facts(batch.distinct(), also=["row_id", "delivery_id", "issued_at"]),
            "row_id",
        )

    return for_each_batch(raw_facts, append_batch, options)
