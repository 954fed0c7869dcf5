"""Validate each delivery independently, against its own dimension members only.

Facts are never joined to members row by row. Both are aggregated into a single table of counts per code,
so data skew in a delivery or code adds no extra cost.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.etl.cleaning import has_measure_overflow, overflow_flags
from starcube.etl.deliveries import ROWS, Deliveries
from starcube.functions.text import lookup_value, string_array_literal
from starcube.model import (
    CODE_COLUMNS,
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_TABLE,
    MEASURE_COLUMNS,
    MAX_KEY_LENGTH,
    MAX_TITLE_LENGTH,
    STAR_TABLES,
)
from starcube.operators.counting import count_distinct_ids_by_bucket
from starcube.operators.reshape import union_all
from starcube.operators.tuning import prevent_pushdown

log = logging.getLogger(__name__)

PASSED = "passed"

# Validation stages in evaluation order, with the violations that fail each stage.
STAGES = {
    "layout": ("absent", "broken", "missing_columns"),
    "dimensions": ("null_keys", "null_titles", "repeated_keys"),
    "facts": ("null_codes", "unknown_codes"),
    "storage": ("long_keys", "long_titles", "oversize_figures"),
}

# SQL expressions for the number of violations in one row of the aggregated code counts.
_CODE_VIOLATION_EXPRS = {
    "null_keys": "if(code IS NULL, listed, 0)",
    "null_titles": "untitled",
    "repeated_keys": "bigint(code IS NOT NULL AND listed > 1)",
    "null_codes": "if(code IS NULL, used, 0)",
    "unknown_codes": "if(code IS NOT NULL AND listed = 0, used, 0)",
    "long_keys": f"if(length(code) > {MAX_KEY_LENGTH}, listed, 0)",
    "long_titles": "long_titled",
}

_CODE_COLUMN_BY_TABLE = {dimension.table: dimension.column for dimension in DIMENSIONS}
_TABLE_GROUP_KEYS = ("delivery_id", "table_name")


class ValidationError(ValueError):
    """A delivery failed validation."""


def unpivot_codes(facts: DataFrame, *extra_exprs: str) -> DataFrame:
    """Unpivot the code columns into one row per fact and dimension, with ``table_name`` and ``code``."""
    pairs = ", ".join(
        f"struct('{dim.table}' AS table_name, {dim.column} AS code)"
        for dim in DIMENSIONS
    )
    return facts.selectExpr(*extra_exprs, f"inline(array({pairs}))")


def _member_code_occurrences(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        *_TABLE_GROUP_KEYS,
        "member_key AS code",
        "1 AS listed",
        "int(title IS NULL) AS untitled",
        f"int(length(title) > {MAX_TITLE_LENGTH}) AS long_titled",
    )


def _aggregate_code_counts(*occurrence_dfs: DataFrame) -> DataFrame:
    """Count occurrences in members (``listed``) and facts (``used``) per delivery, dimension and code."""
    occurrences = union_all(occurrence_dfs)
    count_columns = (
        name for name in occurrences.columns if name not in (*_TABLE_GROUP_KEYS, "code")
    )
    return occurrences.groupBy(*_TABLE_GROUP_KEYS, "code").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    )


def _count_violations_per_table(
    code_counts: DataFrame, count_column: str, stage: str
) -> DataFrame:
    violation_counts = (
        F.expr(f"sum({_CODE_VIOLATION_EXPRS[violation]}) AS {violation}")
        for violation in STAGES[stage]
    )
    return code_counts.groupBy(*_TABLE_GROUP_KEYS).agg(
        F.sum(count_column).alias("n_rows"), *violation_counts
    )


def build_dimension_report(members: DataFrame, delivery_ids: DataFrame) -> DataFrame:
    """Report null keys, duplicate keys and null titles for all six dimensions of each delivery."""
    expected = delivery_ids.distinct().withColumn(
        "table_name", F.explode(string_array_literal(DIMENSION_TABLES))
    )
    violations = STAGES["dimensions"]
    return (
        expected.join(
            _count_violations_per_table(
                _aggregate_code_counts(_member_code_occurrences(members)),
                "listed",
                "dimensions",
            ),
            list(_TABLE_GROUP_KEYS),
            "left",
        )
        .fillna(0, ["n_rows", *violations])
        .selectExpr(
            *_TABLE_GROUP_KEYS,
            "n_rows",
            *violations,
            f"{' + '.join(violations)} = 0 AS passed",
        )
    )


def build_fact_report(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Report landed fact codes that are null or missing from their delivery's members, per delivery and code column."""
    usage_counts = count_distinct_ids_by_bucket(
        unpivot_codes(facts, "delivery_id", "row_id"),
        [*_TABLE_GROUP_KEYS, "code"],
        "row_id",
        "used",
    )
    return (
        _count_violations_per_table(
            _aggregate_code_counts(_member_code_occurrences(members), usage_counts),
            "used",
            "facts",
        )
        .where("n_rows > 0")
        .withColumn("column_name", lookup_value("table_name", _CODE_COLUMN_BY_TABLE))
        .selectExpr(
            "delivery_id",
            "column_name",
            "n_rows",
            "null_codes AS n_null",
            "unknown_codes AS n_unknown",
            "null_codes + unknown_codes = 0 AS passed",
        )
    )


def find_orphan_codes(
    facts: DataFrame, members: DataFrame, stored_members: DataFrame
) -> DataFrame:
    """Return fact codes missing from their delivery's members, and whether each exists in the warehouse."""
    fact_codes = unpivot_codes(facts, "delivery_id", "issued_at", "row_id").where(
        "code IS NOT NULL"
    )
    usage_counts = count_distinct_ids_by_bucket(
        fact_codes, [*_TABLE_GROUP_KEYS, "code", "issued_at"], "row_id", "used"
    )
    orphans = (
        union_all([usage_counts, _member_code_occurrences(members)])
        .groupBy(*_TABLE_GROUP_KEYS, "code")
        .agg(
            F.expr("count(listed) AS listed"),
            F.expr("sum(used) AS used"),
            F.expr("min(issued_at) AS first_seen"),
            F.expr("max(issued_at) AS last_seen"),
        )
        .where("listed = 0")
        .groupBy("table_name", "code")
        .agg(
            F.expr("sum(used) AS n_rows"),
            F.expr("count(*) AS n_deliveries"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )
    stored_codes = stored_members.selectExpr(
        "table_name", "member_key AS code", "true AS is_stored"
    )
    return orphans.join(stored_codes, ["table_name", "code"], "left").select(
        lookup_value("table_name", _CODE_COLUMN_BY_TABLE).alias("column_name"),
        "code",
        "n_rows",
        "n_deliveries",
        "first_seen",
        "last_seen",
        F.isnotnull("is_stored").alias("in_warehouse"),
    )


def find_storage_violations(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per landed value that exceeds the length or numeric range of its target column."""
    fact_flags = F.concat(
        _length_violation_flags(dict.fromkeys(CODE_COLUMNS, MAX_KEY_LENGTH)),
        F.array(*overflow_flags()),
    )
    member_limits = {"member_key": MAX_KEY_LENGTH, "title": MAX_TITLE_LENGTH}
    fact_violations = _explode_flagged_values(
        facts, "raw_facts", [*CODE_COLUMNS, *MEASURE_COLUMNS], fact_flags
    )
    member_violations = _explode_flagged_values(
        members,
        "raw_members",
        list(member_limits),
        _length_violation_flags(member_limits),
    )
    return fact_violations.union(member_violations).distinct()


def _length_violation_flags(limits: dict[str, int]) -> Column:
    return F.array(*(F.length(column) > limit for column, limit in limits.items()))


def _explode_flagged_values(
    df: DataFrame, source_table: str, columns: list[str], flags: Column
) -> DataFrame:
    return (
        df.withColumn("flags", prevent_pushdown(flags))
        .where("array_contains(flags, true)")
        .select("*", F.posexplode("flags").alias("place", "is_flagged"))
        .where("is_flagged")
        .withColumn("column_name", F.get(string_array_literal(columns), "place"))
        .withColumn("bad_value", F.get(F.array(*columns), "place"))
        .select(
            F.lit(source_table).alias("source_table"),
            "row_id",
            "column_name",
            "delivery_id",
            F.when(F.col("column_name").isin(*MEASURE_COLUMNS), "oversize")
            .otherwise("too_long")
            .alias("problem"),
            "bad_value",
        )
    )


def findings(deliveries: Deliveries) -> DataFrame:
    """Return all deliveries' row and violation counts as ``delivery_id``, ``table_name``, ``finding`` and ``n``."""
    facts = deliveries.facts.withColumn(
        "oversize", prevent_pushdown(has_measure_overflow().cast("int"))
    )
    finding_specs = [
        ("table_name", name, count)
        for name, count in {ROWS: "listed", **_CODE_VIOLATION_EXPRS}.items()
    ]
    # Unpivoting repeats each fact once per dimension, so count measure overflows under the first dimension only.
    finding_specs.append(
        (
            f"'{FACT_TABLE}'",
            "oversize_figures",
            f"if(table_name = '{DIMENSION_TABLES[0]}', oversize, 0)",
        )
    )
    structs = ", ".join(
        f"struct({table} AS table_name, '{name}' AS finding, {n} AS n)"
        for table, name, n in finding_specs
    )
    code_counts = _aggregate_code_counts(
        _member_code_occurrences(deliveries.members),
        unpivot_codes(facts, "delivery_id", "1 AS used", "oversize"),
    )
    return deliveries.findings.unionByName(
        code_counts.selectExpr("delivery_id", f"inline(array({structs}))").where(
            "n > 0"
        )
    )


def count_violations(deliveries: Deliveries) -> DataFrame:
    """Return the ``stage`` and violation count (``n_faults``) per failed delivery, table and ``fault``.

    Layout violations suppress a delivery's other violations, because a missing column makes every row look invalid.
    """
    stage_by_violation = {
        violation: stage
        for stage, violations in STAGES.items()
        for violation in violations
    }
    is_layout_stage = F.col("stage") == "layout"
    return (
        findings(deliveries)
        .where(F.col("finding") != ROWS)
        .groupBy(
            *_TABLE_GROUP_KEYS,
            F.col("finding").alias("fault"),
            lookup_value("finding", stage_by_violation).alias("stage"),
        )
        .agg(F.sum("n").alias("n_faults"))
        .withColumn(
            "is_noise",
            F.bool_or(is_layout_stage).over(Window.partitionBy("delivery_id"))
            & ~is_layout_stage,
        )
        .where("NOT is_noise")
        .drop("is_noise")
    )


def verdicts(deliveries: Deliveries) -> DataFrame:
    """Return one validation result per delivery.

    ``verdict`` is the first failed stage, or ``passed``; ``reasons`` lists the same violations as ``count_violations``.
    Submitted rows are counted in one column per table, and totaled in ``member_rows`` and ``fact_rows``.
    """
    when_clauses = " ".join(
        f"WHEN bool_or(n > 0 AND finding IN {violations}) THEN '{stage}'"
        for stage, violations in STAGES.items()
    )
    reason = f"if(n > 0 AND finding <> '{ROWS}', struct(table_name, finding), NULL)"
    relevant_reasons = f"filter(reasons, reason -> verdict <> 'layout' OR reason.finding IN {STAGES['layout']})"
    row_counts = (
        f"coalesce(sum(n) FILTER (WHERE finding = '{ROWS}' AND table_name = '{table}'), 0) AS {table}"
        for table in STAR_TABLES
    )
    return (
        findings(deliveries)
        .groupBy("delivery_id")
        .agg(
            F.expr(f"CASE {when_clauses} ELSE '{PASSED}' END AS verdict"),
            F.expr(f"sort_array(collect_set({reason})) AS reasons"),
            *map(F.expr, row_counts),
        )
        .withColumn(
            "reasons",
            F.expr(
                f"transform({relevant_reasons}, each -> concat(each.table_name, ': ', each.finding))"
            ),
        )
        .selectExpr(
            "*",
            f"{' + '.join(DIMENSION_TABLES)} AS member_rows",
            f"{FACT_TABLE} AS fact_rows",
        )
    )


def rejections(verdicts_df: DataFrame) -> DataFrame:
    """Return the ``verdicts`` of the deliveries that failed validation."""
    return verdicts_df.where(F.col("verdict") != PASSED).select(
        "delivery_id", "verdict", "reasons"
    )


def find_rejected_deliveries(deliveries: Deliveries) -> DataFrame:
    """Return the deliveries' ``rejections``, skipping the source scan for row counts, which do not affect verdicts."""
    violations = deliveries.findings.where(F.col("finding") != ROWS)
    return rejections(verdicts(replace(deliveries, findings=violations)))


def _describe_rejections(verdicts_df: DataFrame) -> Iterator[str]:
    for row in rejections(verdicts_df).toLocalIterator():
        yield f"delivery {row.delivery_id} failed at {row.verdict} ({'; '.join(row.reasons)})"


def require_passed(verdicts_df: DataFrame) -> None:
    """Log each failed delivery, then raise ``ValidationError`` if there were any."""
    n_failures, failure = 0, None
    for failure in _describe_rejections(verdicts_df):
        log.error(failure)
        n_failures += 1
    if n_failures:
        raise ValidationError(
            f"{n_failures} deliveries were rejected; the last: {failure}"
        )
