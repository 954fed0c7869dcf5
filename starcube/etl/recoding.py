"""Migrate the stored star schema to a new classification that renames or merges dimension members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.etl.cleaning import add_fact_id, stamp
from starcube.functions.text import any_of, lookup_value, surrogate_key
from starcube.model import CODE_COLUMNS, MARGIN, MEASURES, CodeBook, Dimension, Measure
from starcube.operators.sieve import bloom_semi_join
from starcube.scratch import materialize_large
from starcube.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Recoding:
    """An old-to-new key mapping for one dimension, with titles for target members that may not exist yet."""

    dimension: Dimension
    new_keys: Mapping[str, str]
    new_titles: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.new_keys or self.new_keys.keys() & set(self.new_keys.values()):
            raise ValueError(
                "a recoding must replace some keys, and none that it also gives out"
            )


def recode(
    warehouse: Warehouse,
    recodings: Sequence[Recoding],
    run_at: datetime,
    codes: CodeBook = CodeBook(),
) -> DataFrame:
    """Add the new members, remap the facts to them, then remove the replaced members. Return the rewritten facts.

    Each step is a single idempotent write, so an interrupted migration can be rerun, and referential integrity
    holds between steps. Facts that map to the same key are aggregated and counted in ``n_sources``.
    """
    if not recodings or len({recoding.dimension for recoding in recodings}) < len(
        recodings
    ):
        raise ValueError("give one recoding for each dimension that changes")
    _add_new_members(warehouse, recodings, run_at)

    facts = warehouse.facts.read()
    has_old_key = any_of(
        F.col(recoding.dimension.column).isin(*recoding.new_keys)
        for recoding in recodings
    )
    needs_rekey = has_old_key | (F.col("fact_id") != surrogate_key(CODE_COLUMNS))
    new_codes = {
        recoding.dimension.column: F.coalesce(
            lookup_value(recoding.dimension.column, recoding.new_keys),
            recoding.dimension.column,
        )
        for recoding in recodings
    }
    facts_to_rekey = materialize_large(facts.where(needs_rekey), "moving")
    colliding_facts = bloom_semi_join(
        facts.where(~needs_rekey),
        facts_to_rekey.withColumns(new_codes).select(*CODE_COLUMNS),
        CODE_COLUMNS,
    )
    source_facts = facts_to_rekey.unionByName(
        materialize_large(colliding_facts, "in_the_way")
    )
    grouped = source_facts.withColumns(new_codes).groupBy(*CODE_COLUMNS)
    combined = grouped.agg(
        F.count("*").alias("n_sources"),
        *(_sum_measure(measure, codes) for measure in MEASURES),
    )
    combined = materialize_large(stamp(add_fact_id(combined), run_at), "combined")
    warehouse.replace_facts(source_facts, combined)

    is_replaced = any_of(
        (F.col("table_name") == recoding.dimension.table)
        & F.col("member_key").isin(*recoding.new_keys)
        for recoding in recodings
    )
    warehouse.remove_members(warehouse.members.read().where(is_replaced))
    return combined


def _add_new_members(
    warehouse: Warehouse, recodings: Sequence[Recoding], run_at: datetime
) -> None:
    rows = [
        (recoding.dimension.table, key, title)
        for recoding in recodings
        for key, title in recoding.new_titles.items()
    ]
    members = warehouse.spark.createDataFrame(
        rows, "table_name string, member_key string, title string"
    )
    new_members = members.join(
        warehouse.members.read(), ["table_name", "member_key"], "left_anti"
    )
    default_load_order = (
        "timestamp(NULL) AS issued_at",
        "bigint(NULL) AS source_id",
        "0 AS record_no",
    )
    warehouse.upsert_members(
        stamp(new_members, run_at).selectExpr(
            "*", "string(NULL) AS description", *default_load_order
        )
    )


def _sum_measure(measure: Measure, codes: CodeBook) -> Column:
    """Return a measure's exact sum, or null if an input is null, the sum overflows, or it would add up bounds."""
    n_sources = F.count("*")
    is_additive = (F.col(MARGIN.column) == codes.estimate) & (
        F.count(measure.column) == n_sources
    )
    return F.when(
        (n_sources == 1) | is_additive,
        F.sum(measure.column).try_cast(measure.stored_type),
    ).alias(measure.column)
