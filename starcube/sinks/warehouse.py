"""The star schema, stored as Parquet under one root folder and optionally registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcube.model import (
    CODE_COLUMNS,
    DIMENSION_SCHEMA,
    DIMENSION_TABLES,
    FACT_SCHEMA,
    FACT_TABLE,
    MEASURE_COLUMNS,
    MEMBERS_SCHEMA,
    PERIOD,
    REGION,
    STAR_SCHEMAS,
    STAR_TABLES,
    CodeBook,
)
from starcube.operators.constraints import enforce_schema, profile_columns
from starcube.operators.natural_key import NaturalKey
from starcube.operators.reshape import union_all
from starcube.sinks.catalog import Namespace
from starcube.sinks.keyed_table import KeyedTable
from starcube.sinks.versions import AppendTable
from starcube.sources.tables import StarSchema

# Columns overwritten by an upsert. Keys and the codes that make up a fact_id keep their originally inserted values.
MEMBER_UPDATE_COLUMNS = ("title", "description", "ingested_at")
FACT_UPDATE_COLUMNS = (*MEASURE_COLUMNS, "ingested_at")

REJECTIONS_SCHEMA = "delivery_id bigint, verdict string, reasons array<string>"


class StarStore(Protocol):
    """The interface that a load target must implement.

    Upsert methods take a DataFrame with the table and load order columns. They return the change set:
    one row per key, with the key's row count before deduplication in ``n_records``.
    """

    def create(self) -> None: ...

    def upsert_members(self, members_df: DataFrame) -> DataFrame: ...

    def upsert_facts(self, facts_df: DataFrame) -> DataFrame: ...

    def record_rejections(self, rejections_df: DataFrame) -> None: ...

    def star(self) -> StarSchema: ...


def with_audit_time(df: DataFrame) -> DataFrame:
    """Add ``ingested_at`` with the current timestamp if the column is missing."""
    return (
        df
        if "ingested_at" in df.columns
        else df.withColumn("ingested_at", F.current_timestamp())
    )


def enforce_fact_schema(facts_df: DataFrame) -> DataFrame:
    """Conform cleaned facts to the table schema. A type mismatch or a null id, code or audit time fails the write."""
    return enforce_schema(
        with_audit_time(facts_df),
        FACT_SCHEMA,
        ["fact_id", *CODE_COLUMNS, "ingested_at"],
        FACT_TABLE,
    )


def open_fact_table(
    spark: SparkSession,
    path: str,
    update_columns: Sequence[str],
    base: Callable[[], DataFrame] | None,
    region_buckets: int | None = None,
) -> KeyedTable:
    """Open a table of fact ids, codes and ``update_columns``, partitioned by period and bucketed by region."""
    return KeyedTable(
        spark,
        path,
        StructType(
            [
                FACT_SCHEMA[column]
                for column in ("fact_id", *CODE_COLUMNS, *update_columns)
            ]
        ),
        keys=["fact_id"],
        update_columns=update_columns,
        partition_by=PERIOD.column,
        base=base,
        bucket_by=REGION.column,
        n_buckets=region_buckets,
        natural_key=NaturalKey(
            "fact_id", CODE_COLUMNS, leading=[REGION.column, PERIOD.column]
        ),
    )


class Warehouse:
    """A star schema stored under ``root``.

    The six dimension tables have separate folders but are written by one job, so they are updated atomically.
    ``base`` is an existing star schema to start from. It is read in place until the first write and never modified.
    With a ``namespace``, all seven tables can also be queried by name in SQL and reflect every committed write.
    ``region_buckets`` is the number of buckets per period in a new fact table; the default depends on the size of
    the first write. A load reads and rewrites only the buckets it has facts for.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: StarSchema | None = None,
        namespace: str | None = None,
        region_buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.namespace = (
            Namespace(spark, namespace, f"{root}/catalog") if namespace else None
        )
        self.members = KeyedTable(
            spark,
            f"{root}/dimensions",
            MEMBERS_SCHEMA,
            keys=["table_name", "member_key"],
            update_columns=MEMBER_UPDATE_COLUMNS,
            partition_by="table_name",
            base=base and (lambda: base.members),
        )
        base_facts = base and (lambda: base.facts)
        self.facts = open_fact_table(
            spark,
            f"{root}/{FACT_TABLE}",
            FACT_UPDATE_COLUMNS,
            base_facts,
            region_buckets,
        )
        self.rejections = AppendTable(spark, f"{root}/rejections", REJECTIONS_SCHEMA)

    def create(self) -> None:
        """Create the folders, the namespace and the seven tables if they do not exist.

        Existing rows are preserved, including those inserted via SQL. Raises ``ValueError`` if the namespace's
        tables already have data in an unrelated location.
        """
        self.members.folder.make()
        self.facts.folder.make()
        if self.namespace:
            self.namespace.create()
            for table in DIMENSION_TABLES:
                self.namespace.create_table(table, DIMENSION_SCHEMA)
            self.namespace.create_table(
                FACT_TABLE, FACT_SCHEMA, partition_by=[PERIOD.column]
            )
        self._publish_members()
        self._publish_facts()

    def create_views(self, namespace: str, key_column: str = "member_key") -> None:
        """Create views of the catalog tables in another namespace, aliasing the dimension key as ``key_column``."""
        view_namespace = Namespace(self.spark, namespace, f"{self.root}/views")
        view_namespace.create()
        for table, schema in STAR_SCHEMAS.items():
            aliases = {
                column: key_column if column == "member_key" else column
                for column in schema.names
            }
            view_namespace.create_view(self.namespace, table, aliases)

    def star(self, codes: CodeBook = CodeBook()) -> StarSchema:
        """Return a snapshot of the star schema that is unaffected by later writes."""
        dimensions = self.members.read_partitions(DIMENSION_TABLES)
        tables = {name: df.drop("table_name") for name, df in dimensions.items()} | {
            FACT_TABLE: self.facts.read()
        }
        return StarSchema(tables.__getitem__, codes)

    def upsert_members(self, members_df: DataFrame) -> DataFrame:
        """Upsert members into the dimension given by their ``table_name`` and return the change set."""
        changes_df = self.members.upsert(with_audit_time(members_df))
        self._publish_members()
        return changes_df

    def upsert_facts(self, facts_df: DataFrame, derive_ids: bool = False) -> DataFrame:
        """Upsert facts by ``fact_id`` and return the change set.

        ``derive_ids`` replaces the input ids with ids computed from the codes, as in the cleaning step.
        This avoids shuffling the ids.
        """
        changes_df = self.facts.upsert(enforce_fact_schema(facts_df), derive_ids)
        self._publish_facts()
        return changes_df

    def remove_members(self, members_df: DataFrame) -> None:
        """Delete the members that match ``members_df`` on ``table_name`` and ``member_key``."""
        self.members.replace(members_df)
        self._publish_members()

    def replace_facts(self, deletes_df: DataFrame, inserts_df: DataFrame) -> None:
        """Atomically delete the existing facts in ``deletes_df`` and insert those in ``inserts_df``."""
        self._publish_facts()
        self.facts.replace(deletes_df, enforce_fact_schema(inserts_df))
        self._publish_facts(anew=True)

    def record_rejections(self, rejections_df: DataFrame) -> None:
        """Append to the ``rejections`` table, skipping deliveries already rejected for the same reasons."""
        self.rejections.append(rejections_df.subtract(self.rejections.read()))

    def is_unused(self) -> bool:
        return not (self.members.versions() or self.facts.versions())

    def copy_from(self, source: StarSchema) -> None:
        """Upsert all rows of ``source``, preserving their audit times and treating them as older than any delivery."""
        self.members.copy_from(source.members)
        self._publish_members()
        self.facts.copy_from(enforce_fact_schema(source.facts))
        self._publish_facts()

    def describe(self) -> DataFrame:
        """Return one row per table and column, with its data type and non-null count."""
        if self.namespace:
            tables = {
                name: self.namespace.table(name).select(*STAR_SCHEMAS[name].names)
                for name in STAR_TABLES
            }
            tables[FACT_TABLE] = tables[FACT_TABLE].fillna({PERIOD.column: ""})
        else:
            tables = dict(zip(STAR_TABLES, map(self.star().table, STAR_TABLES)))
        return union_all(
            profile_columns(df).selectExpr(f"'{name}' AS table_name", "*")
            for name, df in tables.items()
        )

    def merge_pending_members(self, at_least: int = 1) -> None:
        """Merge pending member change sets once their count reaches ``at_least``, or immediately with a namespace."""
        self.members.merge_pending(at_least)
        self._publish_members()

    def merge_pending_facts(self, at_least: int = 1) -> None:
        """Merge pending fact change sets once their count reaches ``at_least``, or immediately with a namespace."""
        self.facts.merge_pending(at_least)
        self._publish_facts()

    def _publish_members(self) -> None:
        if not self.namespace:
            return
        self.members.merge_pending()
        for table in DIMENSION_TABLES:
            if self.namespace.has_rows_outside(table, self.members.folder):
                inserted_df = self.namespace.table(table).dropDuplicates(["member_key"])
                self.members.copy_from(
                    inserted_df.withColumn("table_name", F.lit(table))
                )
        for table, _, location in self.members.partitions():
            self.namespace.point_table(table, location)

    def _publish_facts(self, anew: bool = False) -> None:
        """Sync the fact table to the catalog. A bucketed table gets ``bucket`` as a second partition column."""
        if not self.namespace:
            return
        self.facts.merge_pending()
        catalog_df = self.namespace.table(FACT_TABLE)
        if self.namespace.has_rows_outside(FACT_TABLE, self.facts.folder):
            self.facts.copy_from(
                catalog_df.fillna({PERIOD.column: ""}).dropDuplicates(["fact_id"])
            )
        partitions, schema, partition_columns = (
            self.facts.partitions(),
            FACT_SCHEMA,
            [PERIOD.column],
        )
        if any(partition.bucket for partition in partitions):
            schema, partition_columns = StructType([*schema]).add("bucket", "string"), [
                *partition_columns,
                "bucket",
            ]
        if anew or set(catalog_df.columns) != set(schema.names):
            self.namespace.forget_table(FACT_TABLE)
            self.namespace.create_table(FACT_TABLE, schema, partition_columns)
        specs_by_location = {
            location: dict(zip(partition_columns, values))
            for *values, location in partitions
        }
        self.namespace.point_partitions(FACT_TABLE, specs_by_location)
