"""Extra fact file columns, stored alongside the star schema with one row per fact and attribute.

This long (entity-attribute-value) format supports new attributes without changing schema or code or rewriting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from starcube.etl.cleaning import add_fact_id, has_all_codes, strip_columns
from starcube.etl.extraction import extract_records_with_codes
from starcube.functions.text import strip, string_array_literal
from starcube.model import CODE_COLUMNS, FACT_HEADERS, LOAD_ORDER, build_schema
from starcube.operators.tuning import filter_without_pushdown
from starcube.sinks.keyed_table import KeyedTable
from starcube.sinks.warehouse import Warehouse
from starcube.sources.delimited_tables import field
from starcube.sources.exports import Exports

ATTRIBUTE_SCHEMA = build_schema(
    fact_id=StringType(),
    attribute_name=StringType(),
    attribute_value=StringType(),
    export_id=LongType(),
    name_group=StringType(),
)
_NON_ATTRIBUTE_HEADERS = ["ID", *FACT_HEADERS]


def get_attribute_table(warehouse: Warehouse) -> KeyedTable:
    """Return the attribute table, hashed by name into 16 partitions so a load does not touch most other attributes."""
    return KeyedTable(
        warehouse.spark,
        f"{warehouse.root}/fact_attributes",
        ATTRIBUTE_SCHEMA,
        keys=["fact_id", "attribute_name", "name_group"],
        update_columns=["attribute_value", "export_id"],
        partition_by="name_group",
    )


def extract_attributes(exports: Exports, report: str | None = None) -> DataFrame:
    """Unpivot non-model columns to one row per record and attribute, skipping records missing any of the six codes."""
    attribute_names = F.array_except(
        F.array_compact("header"), string_array_literal(_NON_ATTRIBUTE_HEADERS)
    )
    records = extract_records_with_codes(
        exports, also=["issued_at", "header", "fields"], report=report
    )
    records = strip_columns(records.where(F.size(attribute_names) > 0), CODE_COLUMNS)
    return (
        add_fact_id(filter_without_pushdown(records, has_all_codes()))
        .withColumn("attribute_name", F.explode(attribute_names))
        .withColumn("attribute_value", field("attribute_name"))
        .withColumns(
            {
                "attribute_value": F.nullif(strip("attribute_value"), F.lit("")),
                "name_group": F.expr("string(crc32(attribute_name) % 16)"),
                "source_id": F.col("export_id"),
            }
        )
        .select(*ATTRIBUTE_SCHEMA.names, *LOAD_ORDER)
    )


def load_attributes(
    exports: Exports, warehouse: Warehouse, report: str | None = None
) -> DataFrame:
    """Upsert the exports' attributes and return all stored attributes. Skipped files are listed at ``report``."""
    table = get_attribute_table(warehouse)
    table.upsert(extract_attributes(exports, report))
    return table.read().drop("name_group")


def with_attributes(
    facts: DataFrame, attributes: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Pivot the named attributes to columns and left join them to the facts. Missing attributes are null."""
    grouped = attributes.where(F.col("attribute_name").isin(*names)).groupBy("fact_id")
    agg_exprs = (
        F.max(F.when(F.col("attribute_name") == name, F.col("attribute_value"))).alias(
            name
        )
        for name in names
    )
    return facts.join(grouped.agg(*agg_exprs), "fact_id", "left")
