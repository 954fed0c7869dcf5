"""Roll back deliveries that have already been loaded into the fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starcube.etl.cleaning import stamp
from starcube.model import CODE_COLUMNS, MEASURE_COLUMNS, LOAD_ORDER
from starcube.operators.reshape import union_all
from starcube.operators.sieve import split_candidates, bloom_semi_join
from starcube.operators.upsert import deduplicate_by_key
from starcube.scratch import materialize_lookup, materialize_large
from starcube.sinks.warehouse import Warehouse

_LINEAGE_COLUMNS = ["fact_id", "issued_at", "source_id"]


def retract(
    warehouse: Warehouse,
    deliveries: DataFrame,
    delivered_facts: DataFrame,
    original_facts: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Restore the fact table to the rows and measures it would have without ``deliveries`` (``delivery_id``).

    ``delivered_facts`` holds all loaded facts, and ``original_facts`` is the table before those loads. A fact last
    written by a retracted delivery falls back to its latest remaining row, then to its original row, and is otherwise
    deleted. This is a single idempotent write of the affected partitions. Returns the action taken for each fact.
    """
    retracted_ids = materialize_lookup(
        deliveries.select("delivery_id").distinct(), "retracted"
    )
    retracted_lineage = delivered_facts.join(
        retracted_ids, "delivery_id", "left_semi"
    ).select(*_LINEAGE_COLUMNS, "delivery_id")
    # Materialize so that sizing the Bloom filter, building it and the join do not each scan all delivered facts.
    retracted_lineage = materialize_large(retracted_lineage.distinct(), "sources")
    candidates, _ = split_candidates(
        warehouse.facts.read_with_lineage(), retracted_lineage, _LINEAGE_COLUMNS
    )
    affected = candidates.join(retracted_lineage, _LINEAGE_COLUMNS).select(
        "fact_id", *CODE_COLUMNS, "delivery_id"
    )
    affected = materialize_large(affected, "affected")

    # Original rows have a null load order, so they sort before all delivered rows.
    remaining = union_all(
        [
            original_facts.select("fact_id", *MEASURE_COLUMNS),
            delivered_facts.join(retracted_ids, "delivery_id", "left_anti"),
        ]
    )
    fallback_candidates = bloom_semi_join(remaining, affected, ["fact_id"])
    fallbacks = deduplicate_by_key(
        fallback_candidates,
        ["fact_id"],
        LOAD_ORDER,
        [*MEASURE_COLUMNS, "issued_at", "source_id"],
    )
    changes = materialize_large(affected.join(fallbacks, "fact_id", "left"), "cells")
    warehouse.replace_facts(
        affected, stamp(changes.where("n_records IS NOT NULL"), run_at)
    )
    return changes.selectExpr(
        "fact_id",
        "delivery_id AS retracted_delivery_id",
        "if(n_records IS NULL, 'deleted', 'restored') AS action",
        "source_id AS source_row_id",
        *MEASURE_COLUMNS,
    )
