"""The star schema as DataFrames, and readers for a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.model import (
    DIMENSION_TABLES,
    FACT_TABLE,
    MARGIN,
    RAW_FACTS_SCHEMA,
    RAW_MEMBERS_SCHEMA,
    STAR_SCHEMAS,
    CodeBook,
    Dimension,
)
from starcube.operators.constraints import require_schema
from starcube.operators.reshape import union_all
from starcube.operators.tuning import spread


@dataclass(frozen=True)
class StarSchema:
    """Storage-agnostic access to the fact table and its six dimensions. ``table`` reads a table by name."""

    table: Callable[[str], DataFrame]
    codes: CodeBook = CodeBook()

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def estimates(self) -> DataFrame:
        """The facts that are point estimates rather than confidence bounds."""
        return self.facts.where(F.col(MARGIN.column) == self.codes.estimate)

    @property
    def members(self) -> DataFrame:
        """The union of all six dimension tables, with the source table in ``table_name``."""
        return union_all(
            self.table(name).selectExpr(f"'{name}' AS table_name", "*")
            for name in DIMENSION_TABLES
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.table)

    def keys(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's keys, aliased to the fact table's foreign key column."""
        return self.dimension(dimension).selectExpr(f"member_key AS {dimension.column}")

    def titles(self, dimension: Dimension, alias: str) -> DataFrame:
        """Return a lookup table for joining to facts, with keys as in ``keys`` and titles in the column ``alias``.

        No broadcast hint is applied because the region dimension grows with the data. Spark broadcasts
        dimensions with small files automatically and uses a shuffle join otherwise.
        """
        return self.dimension(dimension).selectExpr(
            f"member_key AS {dimension.column}", f"title AS {alias}"
        )


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_star(
    spark: SparkSession, data_dir: str, codes: CodeBook = CodeBook()
) -> StarSchema:
    return StarSchema(
        lambda table: spark.read.schema(STAR_SCHEMAS[table]).parquet(
            table_path(data_dir, table)
        ),
        codes,
    )


def read_raw_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw fact records. Raises ``SchemaError`` unless they have the declared columns and types."""
    df = require_schema(
        spark.read.parquet(table_path(data_dir, "raw_facts")),
        RAW_FACTS_SCHEMA,
        "raw_facts",
    )
    return spread(df, F.expr("_metadata.row_index div 256"))


def read_raw_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw dimension members. Raises ``SchemaError`` unless they have the declared columns and types."""
    return require_schema(
        spark.read.parquet(table_path(data_dir, "raw_members")),
        RAW_MEMBERS_SCHEMA,
        "raw_members",
    )
