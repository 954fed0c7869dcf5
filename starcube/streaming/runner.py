"""Read raw tables and manifests as streams, and run a handler on each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from starcube.model import RAW_FACTS_SCHEMA, RAW_MEMBERS_SCHEMA
from starcube.scratch import scratch_scope
from starcube.sources.exports import MANIFEST_SUFFIX, parse_manifests
from starcube.sources.tables import table_path


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming query.

    ``checkpoint`` is a directory on shared storage; a query restarted with the same one resumes where it stopped.
    Without a trigger ``interval``, such as ``"5 minutes"``, the query processes all available data and then stops.
    ``merge_every`` is the number of micro-batches merged in one rewrite of the affected partitions. Each batch is
    visible to readers immediately regardless, and a warehouse registered in the catalog merges after every batch.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None
    merge_every: int = 1


def stream_manifests(
    spark: SparkSession, folder: str, options: StreamOptions
) -> DataFrame:
    """Stream parsed manifest entries from a folder and its subfolders."""
    reader = _file_stream(spark, "value string", options)
    lines = reader.text(
        folder, pathGlobFilter=f"*{MANIFEST_SUFFIX}", recursiveFileLookup=True
    )
    return parse_manifests(
        lines.selectExpr("value AS line", "_metadata.file_path AS manifest_path")
    )


def stream_raw_facts(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    return _stream_table(spark, data_dir, "raw_facts", RAW_FACTS_SCHEMA, options)


def stream_raw_members(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    return _stream_table(spark, data_dir, "raw_members", RAW_MEMBERS_SCHEMA, options)


def _stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    options: StreamOptions,
) -> DataFrame:
    # Use a glob so the path can be either a single file or a directory that receives new files.
    return _file_stream(spark, schema, options).parquet(
        table_path(data_dir, f"{{{table}}}")
    )


def _file_stream(
    spark: SparkSession, schema: StructType | str, options: StreamOptions
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one seen. Raise maxFileAge to keep late files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", options.files_per_batch)
        if options.files_per_batch
        else reader
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the query. Spark replays the last micro-batch after a failure, so ``handler`` must be idempotent."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            handler(batch)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )
