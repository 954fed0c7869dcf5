"""External catalog tables that make separately written Parquet folders queryable by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcube.filesystem import Folder
from starcube.functions.text import sql_text
from starcube.scratch import scratch_path

_COLUMN_DEFAULTS = {"ingested_at": " DEFAULT current_timestamp()"}


class Namespace:
    """A catalog namespace of external Parquet tables. Dropping a table does not delete its files."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self._location = Folder(spark, location).uri

    def create(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {sql_text(self._location)}"
        )

    def create_table(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist."""
        folder = Folder(self.spark, f"{self._location}/{table}")
        folder.make()
        columns = (
            f"{field.name} {field.dataType.simpleString()}{_COLUMN_DEFAULTS.get(field.name, '')}"
            for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({', '.join(columns)}) "
            f"USING parquet {partition_clause} LOCATION {sql_text(folder.uri)}"
        )

    def point_table(self, table: str, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} SET LOCATION {sql_text(location)}"
        )

    def point_partitions(
        self, table: str, specs_by_location: Mapping[str, Mapping[str, str]]
    ) -> None:
        """Register each location as the table partition with the given partition spec.

        New partitions are added in a single statement, and those with an unchanged location are skipped.
        """

        def get_unregistered_partitions() -> list[tuple[str, str]]:
            input_folders = self._folders_read(table)
            return [
                (_format_partition_spec(spec), sql_text(uri))
                for uri, spec in specs_by_location.items()
                if f"{uri}/" not in input_folders
            ]

        alter_table = f"ALTER TABLE {self._qualified(table)}"
        if add_clauses := " ".join(
            f"{partition} LOCATION {location}"
            for partition, location in get_unregistered_partitions()
        ):
            self.spark.sql(f"{alter_table} ADD IF NOT EXISTS {add_clauses}")
            for partition, location in get_unregistered_partitions():
                self.spark.sql(f"{alter_table} {partition} SET LOCATION {location}")

    def forget_table(self, table: str) -> None:
        """Drop an external table from the catalog without deleting its files."""
        if self.spark.catalog.getTable(self._qualified(table)).tableType != "EXTERNAL":
            raise ValueError(f"{self.name}.{table} is not an external table")
        self.spark.sql(f"DROP TABLE {self._qualified(table)}")

    def has_rows_outside(self, table: str, folder: Folder) -> bool:
        """Return whether the table has files under the namespace location that relocating it to ``folder`` would hide.

        Raises ``ValueError`` if it has files outside both locations, since those belong to another dataset.
        """
        outside_paths = [
            path
            for path in self._folders_read(table)
            if not path.startswith(f"{folder.uri}/")
        ]
        if unexpected_paths := [
            path for path in outside_paths if not path.startswith(f"{self._location}/")
        ]:
            raise ValueError(
                f"{self.name}.{table} already has rows in {unexpected_paths[0]}; choose another namespace"
            )
        return bool(outside_paths)

    def create_view(
        self, source: Namespace, table: str, aliases: Mapping[str, str]
    ) -> None:
        """Show a table of another namespace in this one. ``columns`` maps its columns to their names in the view."""
        select_list = ", ".join(
            f"{_quote_identifier(column)} AS {_quote_identifier(alias)}"
            for column, alias in aliases.items()
        )
        query = f"SELECT {select_list} FROM {source._qualified(table)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(table)} AS {query}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def _folders_read(self, table: str) -> set[str]:
        parents = {
            unquote(file).rpartition("/")[0] for file in self.table(table).inputFiles()
        }
        return {f"{Folder(self.spark, parent).uri}/" for parent in parents}

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"


@contextmanager
def temporary_namespace(spark: SparkSession) -> Iterator[str]:
    """Create a namespace, yield its name and drop it on exit. External table files are not deleted."""
    name = generate_namespace_name()
    Namespace(spark, name, scratch_path(spark, "namespace")).create()
    try:
        yield name
    finally:
        spark.sql(f"DROP NAMESPACE {name} CASCADE")


def generate_namespace_name() -> str:
    return f"mobility_{uuid.uuid4().hex[:12]}"


def _format_partition_spec(spec: Mapping[str, str]) -> str:
    """Build a ``PARTITION`` clause. Empty values become NULL because the catalog does not support them."""
    assignments = ", ".join(
        f"{column} = {sql_text(value) if value else 'NULL'}"
        for column, value in spec.items()
    )
    return f"PARTITION ({assignments})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
