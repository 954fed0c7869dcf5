"""Versioned Parquet tables in which each write goes to a new numbered folder.

A version is committed once Spark writes its ``_SUCCESS`` marker. Writes are therefore atomic: a failed write has no
effect and readers never see partial data. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcube.filesystem import Folder
from starcube.operators.tuning import bounded_tasks


class VersionedTable:
    """A table stored as version folders named ``<number>-<kind>``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[str]:
        """List the committed version folders, oldest first."""
        return [
            marker.split("/")[0] for marker in self.folder.glob("[0-9]*-*/_SUCCESS")
        ]

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(map(version_number, self.versions()), default=0)

    def _next_number(self) -> int:
        return 1 + max(map(version_number, self.folder.glob("[0-9]*-*")), default=0)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        partition_by: str | None = None,
        subfolders: Iterable[str] = (),
    ) -> str:
        """Write a new version folder, creating ``subfolders`` even if they receive no rows."""
        version = f"{self._next_number():09d}-{kind}"
        required_folders = [
            Folder(self.spark, f"{self.folder.uri}/{version}/{name}")
            for name in subfolders
        ]
        for folder in required_folders:
            folder.make()
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with bounded_tasks(df.sparkSession, df):
            writer.parquet(
                f"{self.folder.uri}/{version}",
                "append" if required_folders else "error",
                partition_by,
                "zstd",
            )
        return version

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder.uri}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )


class SnapshotTable(VersionedTable):
    """A table in which each write is a full snapshot that replaces the previous one."""

    def read(self) -> DataFrame:
        return self._read(self.versions()[-1:])

    def replace(self, df: DataFrame) -> None:
        self._write(df.select(*self.schema.names), "snapshot")

    def superseded_locations(self) -> list[str]:
        """List the folders of earlier snapshots. A retention job may delete them once in-flight reads finish."""
        return [f"{self.folder.uri}/{version}" for version in self.versions()[:-1]]


class AppendTable(VersionedTable):
    """An append-only table with atomic writes."""

    def read(self) -> DataFrame:
        return self._read(self.versions())

    def append(self, df: DataFrame) -> None:
        self._write(df.select(*self.schema.names), "rows")

    def append_new(self, df: DataFrame, key: str) -> None:
        """Append only the rows whose ``key`` is not yet in the table, making the append idempotent.

        Existing keys are scanned only within the incoming key range, which skips nearly all files for increasing keys.
        """
        if self.versions():
            in_range = F.col(key).between(*df.agg(F.min(key), F.max(key)).first())
            df = df.join(self.read().where(in_range).select(key), key, "left_anti")
        self.append(df)


def version_number(folder: str) -> int:
    return int(folder.split("-")[0])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
