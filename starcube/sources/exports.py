"""Read exports: deliveries that consist of a sectioned metadata file and a fact file.

In an export folder the files are named ``<export_id>.metadata.csv`` and ``<export_id>.facts.csv``. Manifests
(``*.manifest.json``) list exports in JSON Lines format, with ``export_id``, ``issued_at`` and ``field_sep``.
If an export is not in any manifest, its issue time defaults to the latest modification time of its files.
A malformed manifest line affects only its own export.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starcube.filesystem import Folder
from starcube.operators.reshape import union_all
from starcube.scratch import materialize
from starcube.sources.delimited_tables import parse_tables
from starcube.sources.text_files import TextFiles, list_files

METADATA_SUFFIX = ".metadata.csv"
FACTS_SUFFIX = ".facts.csv"
MANIFEST_SUFFIX = ".manifest.json"
MANIFEST_SCHEMA = "export_id bigint, issued_at timestamp, field_sep string"

_SEPARATOR_PATTERN = r'[^"\r\n]'
_ID_IN_FILE_NAME = "try_cast(substring_index(_metadata.file_name, '.', 1) AS bigint)"
_MAX_IDS_IN_FILTER = 2_000
# Above this many exports, listing the folder once is cheaper than an existence check per file.
_MAX_EXPORTS_TO_PROBE = 100
_COMPRESSIONS = ("", ".gz", ".bz2")


@dataclass(frozen=True)
class ExportFormat:
    """File format and read options for exports.

    ``separator`` is the default for fact files whose manifest does not specify one.
    Files larger than ``whole_file_bytes`` are parsed in blocks, across as many tasks as needed.
    """

    separator: str = ";"
    metadata_separator: str = ";"
    charset: str = "utf-8"
    whole_file_bytes: int = 8 * 1024 * 1024

    def __post_init__(self) -> None:
        for separator in (self.separator, self.metadata_separator):
            if not re.fullmatch(_SEPARATOR_PATTERN, separator):
                raise ValueError(
                    f"a separator must be one character, and no quote or line end: {separator!r}"
                )


DEFAULT_FORMAT = ExportFormat()


@dataclass(frozen=True)
class Exports:
    """A set of exports. ``index`` has ``export_id``, ``issued_at``, ``separator``, ``has_metadata``, ``has_facts``.

    ``manifest_faults`` holds malformed manifest lines as ``bad_line``, with the ``export_id`` where recoverable.
    """

    index: DataFrame
    manifest_faults: DataFrame
    metadata_files: TextFiles
    fact_files: TextFiles
    metadata_separator: str

    def where(self, condition: Column) -> Exports:
        """Filter the exports by a condition on ``index``."""
        return replace(self, index=self.index.where(condition))

    def parse_metadata(
        self, sections: Sequence[str] = (), columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Parse the given sections of the metadata files (all by default) with ``parse_tables``."""
        exports = self.index.withColumn("separator", F.lit(self.metadata_separator))
        return parse_tables(
            self.metadata_files,
            exports,
            sectioned=True,
            sections=sections,
            columns=columns,
        )

    def parse_facts(self, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Parse the fact files with ``parse_tables``."""
        return parse_tables(
            self.fact_files, self.index, sectioned=False, columns=columns
        )


def parse_manifests(lines: DataFrame) -> DataFrame:
    """Parse each manifest ``line``, keeping the raw text in ``bad_line`` if it cannot be fully parsed."""
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "bad_line"}
    entry = F.from_json("line", f"{MANIFEST_SCHEMA}, bad_line string", options)
    fallback_id = F.regexp_extract(
        "line", r'"export_id"\s*:\s*"?(-?\d+)[\s",}]', 1
    ).try_cast("bigint")
    return (
        lines.where("trim(line) <> ''")
        .select("*", F.inline(F.array(entry)))
        .withColumn("bad_line", F.expr("if(export_id IS NULL, line, bad_line)"))
        .withColumn("export_id", F.coalesce("export_id", fallback_id))
        .drop("line")
    )


def read_export_folder(
    spark: SparkSession, folder: str, file_format: ExportFormat = DEFAULT_FORMAT
) -> Exports:
    """Read all exports under a folder with a single recursive listing. Raises if the folder does not exist."""
    files = list_files(spark, folder)
    manifest_files = files.where(F.col("_metadata.file_name").endswith(MANIFEST_SUFFIX))
    manifests = parse_manifests(
        manifest_files.selectExpr(r"explode(split(string(content), '\r?\n')) AS line")
    )
    return _index_exports(
        *_split_by_file_kind(folder, files, F.expr(_ID_IN_FILE_NAME), file_format),
        manifests,
        file_format,
    )


def read_manifest_exports(
    manifests: DataFrame, folder: str, file_format: ExportFormat = DEFAULT_FORMAT
) -> Exports:
    """Read the exports in ``folder`` that are listed in ``manifests``.

    If their files are in the same directory as each row's ``manifest_path``, the folder listing is skipped. Otherwise
    the folder scan is filtered by export ID, or by ID range if there are too many IDs for an ``IN`` predicate.
    """
    spark = manifests.sparkSession
    export_id = F.expr(_ID_IN_FILE_NAME)
    entries = (
        manifests.where("export_id IS NOT NULL")
        .drop("bad_line")
        .take(_MAX_IDS_IN_FILTER + 1)
    )
    if 0 < len(entries) <= _MAX_IDS_IN_FILTER:
        id_filter = F.expr(
            f"{_ID_IN_FILE_NAME} IN ({', '.join(str(row.export_id) for row in entries)})"
        )
    else:
        id_filter = export_id.between(
            *manifests.agg(F.min("export_id"), F.max("export_id")).first()
        )
    can_probe = (
        "manifest_path" in manifests.columns and len(entries) <= _MAX_EXPORTS_TO_PROBE
    )
    paths = (can_probe and _resolve_export_paths(spark, entries)) or folder
    files = _split_by_file_kind(
        paths, list_files(spark, paths), F.when(id_filter, export_id), file_format
    )
    return _index_exports(*files, manifests, file_format, listed_only=True)


def _resolve_export_paths(spark: SparkSession, entries: Sequence[Row]) -> list[str]:
    """Return every entry's metadata and fact file paths, or an empty list if any file is not next to its manifest."""
    paths = set()
    for row in entries:
        stem = f"{unquote(row.manifest_path).rpartition('/')[0]}/{row.export_id}"
        for suffix in (METADATA_SUFFIX, FACTS_SUFFIX):
            existing_paths = {
                path
                for ext in _COMPRESSIONS
                if Folder(spark, path := stem + suffix + ext).exists()
            }
            if not existing_paths:
                return []
            paths |= existing_paths
    return sorted(paths)


def read_export_pair(
    spark: SparkSession,
    metadata_path: str,
    facts_path: str,
    file_format: ExportFormat = DEFAULT_FORMAT,
) -> Exports:
    """Read two arbitrarily named files as export 0, issued at the current time. Raises if either file is missing."""
    files = (
        read_single_file(spark, path, file_format)
        for path in (metadata_path, facts_path)
    )
    manifest = spark.sql(
        "SELECT 0L AS export_id, current_timestamp() AS issued_at, string(NULL) AS field_sep"
    )
    return _index_exports(*files, manifest, file_format)


def read_single_file(
    spark: SparkSession, path: str, file_format: ExportFormat
) -> TextFiles:
    """Read an arbitrarily named file as part of export 0."""
    files = list_files(spark, path)
    if len(files.inputFiles()) > 1:
        raise ValueError(f"not a single file: {path}")
    return TextFiles(
        path, files, F.expr("0L"), file_format.charset, file_format.whole_file_bytes
    )


def _split_by_file_kind(
    path: str | list[str],
    files: DataFrame,
    export_id: Column,
    file_format: ExportFormat,
) -> Iterator[TextFiles]:
    for suffix in (METADATA_SUFFIX, FACTS_SUFFIX):
        name_matches = F.col("_metadata.file_name").rlike(
            rf"\A-?\d+{re.escape(suffix)}(\.gz|\.bz2)?\z"
        )
        yield TextFiles(
            path,
            files,
            F.when(name_matches, export_id),
            file_format.charset,
            file_format.whole_file_bytes,
        )


def _index_exports(
    metadata_files: TextFiles,
    fact_files: TextFiles,
    manifests: DataFrame,
    file_format: ExportFormat,
    listed_only: bool = False,
) -> Exports:
    # An invalid separator in one manifest must not fail the other exports.
    manifest_separator = F.when(
        F.col("field_sep").rlike(rf"\A{_SEPARATOR_PATTERN}\z"), F.col("field_sep")
    )
    sources = [
        manifests.selectExpr("*", "'manifest' AS kind"),
        metadata_files.listing().selectExpr("*", "'metadata' AS kind"),
        fact_files.listing().selectExpr(
            "*", "'facts' AS kind", "string(NULL) AS bad_line"
        ),
    ]
    index = (
        union_all(sources)
        .groupBy(
            "export_id",
            F.expr("if(export_id IS NULL, bad_line, NULL) AS line_without_id"),
        )
        .agg(
            F.expr("coalesce(max(issued_at), max(modified_at)) AS issued_at"),
            F.coalesce(F.max(manifest_separator), F.lit(file_format.separator)).alias(
                "separator"
            ),
            _has_exactly_one_file("metadata"),
            _has_exactly_one_file("facts"),
            F.expr("bool_or(kind = 'manifest') AS is_listed"),
            F.expr("max(bad_line) AS bad_line"),
            F.expr("bool_or(is_large) AS has_large_file"),
        )
    )
    index = materialize(
        (index.where("is_listed") if listed_only else index).drop(
            "is_listed", "line_without_id"
        )
    )
    manifest_errors = index.where("bad_line IS NOT NULL").select(
        "export_id", "bad_line"
    )
    if index.where("has_large_file").isEmpty():
        metadata_files, fact_files = (
            replace(files, all_small=True) for files in (metadata_files, fact_files)
        )
    index = index.where("export_id IS NOT NULL").drop("bad_line", "has_large_file")
    return Exports(
        index,
        manifest_errors,
        metadata_files,
        fact_files,
        file_format.metadata_separator,
    )


def _has_exactly_one_file(kind: str) -> Column:
    """Build an aggregate that checks whether an export has a file of this kind. Duplicates are ambiguous and raise."""
    n_files = f"count_if(kind = '{kind}')"
    message = f"concat('export ', export_id, ' has several {kind} files')"
    return F.expr(
        f"if({n_files} > 1, raise_error({message}), {n_files} = 1) AS has_{kind}"
    )
