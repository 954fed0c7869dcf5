"""Read text files as DataFrames: one row per file for small files, one row per line for large files."""

from __future__ import annotations

import codecs
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2)\z"
_WIDE_CHARSETS = {
    "utf-16": "UTF-16",
    "utf-16-le": "UTF-16LE",
    "utf-16-be": "UTF-16BE",
    "utf-32": "UTF-32",
}


def list_files(
    spark: SparkSession, path: str | list[str], file_format: str = "binaryFile"
) -> DataFrame:
    """Return a scan of the given files, or a recursive scan of a folder. Raises if a path does not exist."""
    return spark.read.load(path, format=file_format, recursiveFileLookup=True)


@dataclass(frozen=True)
class TextFiles:
    """The subset of ``files`` under ``path`` for which the ``export_id`` expression is not null.

    The expression depends only on file metadata, so other files are pruned without being opened. ``all_small``
    is set when a previous listing found no large files.
    """

    path: str | list[str]
    files: DataFrame
    export_id: Column
    charset: str
    whole_file_bytes: int
    all_small: bool = False

    def listing(self) -> DataFrame:
        """Return ``export_id``, ``modified_at`` and ``is_large`` for each file. Spark skips zero-byte files."""
        columns = F.col("modificationTime").alias("modified_at"), self._is_large.alias(
            "is_large"
        )
        # This reads only file metadata, so one task per core is enough.
        return self._select(self.files, *columns).coalesce(
            self.files.sparkSession.sparkContext.defaultParallelism
        )

    def small_texts(self) -> DataFrame:
        """Return ``export_id`` and ``text`` for files small enough to be parsed whole."""
        return self._select(
            self.files.where(~self._is_large),
            decode(F.col("content"), self.charset).alias("text"),
        )

    @cached_property
    def has_large_files(self) -> bool:
        return not (
            self.all_small or self._select(self.files.where(self._is_large)).isEmpty()
        )

    def large_lines(self) -> DataFrame:
        """Return ``export_id``, ``block`` and ``line`` for large files. Each block is read in order by one task."""
        return self._select(
            list_files(self.files.sparkSession, self.path, "text").where(
                self._is_large
            ),
            F.col("_metadata.file_block_start").alias("block"),
            decode(F.col("value").cast("binary"), self.charset).alias("line"),
        )

    @cached_property
    def _is_large(self) -> Column:
        # UTF-16/32 cannot be split into lines as raw bytes, and a compressed file's uncompressed size is unknown.
        if codecs.lookup(self.charset).name in _WIDE_CHARSETS:
            return F.lit(False)
        return F.expr(
            f"_metadata.file_size > {self.whole_file_bytes} OR _metadata.file_name RLIKE r'{_COMPRESSED_SUFFIX_PATTERN}'"
        )

    def _select(self, scan: DataFrame, *columns: Column) -> DataFrame:
        return scan.where(F.isnotnull(self.export_id)).select(
            self.export_id.alias("export_id"), *columns
        )


def decode(content: Column, charset: str) -> Column:
    """Decode a binary column from UTF-8, UTF-16, UTF-32 or any single-byte encoding supported by Python."""
    encoding = codecs.lookup(charset).name
    if encoding in ("utf-8", "utf-8-sig"):
        return content.cast("string")
    if encoding in _WIDE_CHARSETS:
        return F.decode(content, _WIDE_CHARSETS[encoding])
    non_ascii_bytes = bytes(range(128, 256))
    decoded_chars = non_ascii_bytes.decode(encoding, errors="replace")
    if len(decoded_chars) != len(non_ascii_bytes):
        raise ValueError(f"unsupported character set: {charset}")
    return F.translate(
        F.decode(content, "ISO-8859-1"),
        non_ascii_bytes.decode("latin-1"),
        decoded_chars,
    )
