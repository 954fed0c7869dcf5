"""Load data, quarantining invalid fact rows instead of rejecting their entire delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starcube.etl.cleaning import (
    overflow_flags,
    rename_fact_columns,
    stamp,
    to_storage_format,
    strip_columns,
    filter_valid_members,
)
from starcube.etl.deliveries import prepare_landed_facts, prepare_landed_members
from starcube.etl.validation import unpivot_codes
from starcube.functions.text import string_array_literal
from starcube.model import (
    CODE_COLUMNS,
    DIMENSIONS,
    FACT_HEADERS,
    MEASURE_COLUMNS,
    LOAD_ORDER,
    RAW_FACTS_SCHEMA,
    build_schema,
)
from starcube.operators.tuning import prevent_pushdown
from starcube.scratch import materialize_lookup, materialize_large
from starcube.sinks.versions import SnapshotTable
from starcube.sinks.warehouse import Warehouse
from starcube.sources.tables import StarSchema

QUARANTINE_SCHEMA = StructType(
    [
        *RAW_FACTS_SCHEMA,
        *build_schema(
            reason=StringType(), column_name=StringType(), raw_value=StringType()
        ),
    ]
)

# All (reason, column) pairs for quarantining a fact, in order of precedence.
_QUARANTINE_REASONS = [
    *(("null_code", code) for code in CODE_COLUMNS),
    *(("unknown_code", code) for code in CODE_COLUMNS),
    *(("oversize", measure) for measure in MEASURE_COLUMNS),
]


def get_quarantine_table(warehouse: Warehouse) -> SnapshotTable:
    return SnapshotTable(
        warehouse.spark, f"{warehouse.root}/quarantine", QUARANTINE_SCHEMA
    )


def load_with_quarantine(
    raw_members: DataFrame, raw_facts: DataFrame, warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    """Upsert valid members, then the facts that are valid against the updated dimensions. Quarantine the other facts.

    Returns the quarantine table. Its rows keep all landed columns, so they can be resubmitted as ``raw_facts``
    once their members have arrived. Rows that then load successfully are removed from quarantine.
    """
    warehouse.upsert_members(
        stamp(filter_valid_members(prepare_landed_members(raw_members)), run_at)
    )
    flagged = materialize_large(
        flag_invalid_facts(raw_facts, warehouse.star()), "judged"
    )
    warehouse.upsert_facts(
        stamp(to_storage_format(flagged.where("fault = 0")), run_at), derive_ids=True
    )

    raw_values = ", ".join(
        f"'{column}', {header.lower()}" for header, column in FACT_HEADERS.items()
    )
    invalid_facts = (
        flagged.where("fault > 0")
        .select("landed.*", "fault")
        .distinct()
        .withColumn(
            "reason",
            F.element_at(
                string_array_literal(reason for reason, _ in _QUARANTINE_REASONS),
                F.col("fault"),
            ),
        )
        .withColumn(
            "column_name",
            F.element_at(
                string_array_literal(column for _, column in _QUARANTINE_REASONS),
                F.col("fault"),
            ),
        )
        .withColumn("raw_value", F.expr(f"map({raw_values})[column_name]"))
        .drop("fault")
    )
    quarantine = get_quarantine_table(warehouse)
    existing = quarantine.read()
    resubmitted_ids = (
        flagged.selectExpr("source_id AS row_id")
        .join(existing, "row_id", "left_semi")
        .distinct()
    )
    quarantine.replace(
        existing.join(resubmitted_ids, "row_id", "left_anti").unionByName(invalid_facts)
    )
    return quarantine.read()


def flag_invalid_facts(raw_facts: DataFrame, star: StarSchema) -> DataFrame:
    """Return trimmed facts with a ``fault`` index and, for invalid facts, the raw ``landed`` row.

    ``fault`` is the 1-based position of the first violation in ``_QUARANTINE_REASONS``, or 0 for a valid fact.
    Only distinct codes are checked against the dimensions, and only the unknown ones are joined back to the facts.
    """
    codes = strip_columns(
        unpivot_codes(rename_fact_columns(raw_facts)).distinct(), ["code"]
    )
    unknown_codes = materialize_lookup(
        codes.subtract(star.members.select("table_name", "member_key")), "unknown_codes"
    )
    facts = prepare_landed_facts(
        raw_facts.withColumn("landed", F.struct(*RAW_FACTS_SCHEMA.names))
    )
    for dim in DIMENSIONS:
        dim_unknown_codes = unknown_codes.where(F.col("table_name") == dim.table)
        facts = facts.join(
            dim_unknown_codes.selectExpr(
                f"code AS {dim.column}", f"true AS no_{dim.column}"
            ),
            dim.column,
            "left",
        )
    flags = F.array(
        *map(F.isnull, CODE_COLUMNS),
        *(F.col(f"no_{code}") for code in CODE_COLUMNS),
        *overflow_flags(),
    )
    flagged = facts.withColumn(
        "fault", prevent_pushdown(F.array_position(flags, True).cast("int"))
    )
    return flagged.selectExpr(
        *CODE_COLUMNS,
        *MEASURE_COLUMNS,
        *LOAD_ORDER,
        "fault",
        "if(fault > 0, landed, NULL) AS landed",
    )
