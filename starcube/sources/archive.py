"""The export archive: a table with one row per export, containing the text of its metadata and facts files."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.filesystem import Folder
from starcube.operators.tuning import spread
from starcube.scratch import scratch_path
from starcube.shipping import register_pickle_by_value
from starcube.sources.exports import (
    FACTS_SUFFIX,
    MANIFEST_SCHEMA,
    MANIFEST_SUFFIX,
    METADATA_SUFFIX,
)
from starcube.sources.tables import table_path

register_pickle_by_value(__name__)

ARCHIVE_SCHEMA = f"{MANIFEST_SCHEMA}, metadata_text string, facts_text string"
METADATA, FACTS = BOTH_FILES = ("metadata_text", "facts_text")
_SUFFIXES = {METADATA: METADATA_SUFFIX, FACTS: FACTS_SUFFIX}
_MANIFEST_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def unpack_archive(
    archive_df: DataFrame, folder: str, file_columns: Sequence[str] = BOTH_FILES
) -> None:
    """Extract the archive's ``file_columns`` to files in an export folder, writing from the executors.

    Each file is written under a temporary name and then renamed. A manifest is written after the files it lists.
    Existing files are skipped, so task retries are idempotent.
    """
    target = Folder(archive_df.sparkSession, folder)
    target.make()
    manifest = F.to_json(
        F.struct("export_id", "issued_at", "field_sep"), _MANIFEST_TIMESTAMP_OPTIONS
    )
    exports_df = spread(archive_df, "export_id").select(
        "export_id", manifest.alias("manifest"), *file_columns
    )
    written_ids_df = exports_df.mapInArrow(
        partial(_write_files, target.uri), "export_id bigint"
    )
    written_ids_df.write.format("noop").mode("append").save()


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(
        folder_uri.removeprefix("file:").replace("s3a://", "s3://")
    )

    def write_if_absent(name: str, content: bytes) -> None:
        if filesystem.get_file_info(f"{root}/{name}").is_file:
            return
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{root}/{name}")

    for batch in filter(len, batches):
        export_ids = batch["export_id"].to_pylist()
        for column in filter(_SUFFIXES.get, batch.column_names):
            for export_id, text in zip(export_ids, batch[column]):
                if text.is_valid:
                    # Write a newline for empty text, since a zero-byte file would be treated as missing.
                    write_if_absent(
                        f"{export_id}{_SUFFIXES[column]}",
                        text.as_buffer().to_pybytes() or b"\n",
                    )
        manifest = "\n".join(batch["manifest"].to_pylist()).encode()
        write_if_absent(
            f"{hashlib.sha256(manifest).hexdigest()[:32]}{MANIFEST_SUFFIX}", manifest
        )
        yield batch.select(["export_id"])


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        table_path(data_dir, "export_files")
    )


def resolve_export_folder(
    spark: SparkSession, data_dir: str, file_columns: Sequence[str] = BOTH_FILES
) -> str:
    """Return ``<data_dir>/exports`` if it exists, or a scratch folder with ``file_columns`` extracted from the archive."""
    folder = f"{data_dir}/exports"
    if not Folder(spark, folder).exists():
        folder = scratch_path(spark, "exports")
        unpack_archive(read_archive(spark, data_dir), folder, file_columns)
    return folder
