"""Data quality checks for the star schema: referential integrity, completeness and plausibility of measures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.analytics.selection import filter_matched_facts
from starcube.analytics.views import count_facts_by_code
from starcube.functions.text import surrogate_key, string_array_literal
from starcube.model import (
    CODE_COLUMNS,
    DIMENSION_TABLES,
    FACT_TABLE,
    MEASURE_COLUMNS,
    MARGIN,
    MODE,
    MOTIVE,
    PERIOD,
    POPULATION,
    REGION,
    Dimension,
    code_columns_except,
)
from starcube.operators.ordered import exact_median
from starcube.operators.reshape import union_all
from starcube.scratch import materialize
from starcube.sources.tables import StarSchema

# Quantity -> (daily units per yearly unit, tolerance for the publisher's rounding).
_DAILY_TO_YEARLY_CONVERSIONS = {
    "trips": (1, "2.5"),
    "distance": (1, "2.5"),
    "time": (60, "0.1"),
}


def check_integrity(star: StarSchema) -> DataFrame:
    """Count orphaned facts, unused members and duplicate titles per dimension, plus facts with an incorrect ID."""
    members = star.members.select("table_name", "member_key", "title")
    usage_counts = members.join(
        count_facts_by_code(star), ["table_name", "member_key"], "full"
    ).selectExpr(
        "table_name",
        "n_facts",
        "if(title IS NULL, n_facts, 0) AS orphan_facts",
        "int(n_facts IS NULL) AS unused_members",
    )
    title_counts = (
        members.groupBy("table_name", "title")
        .count()
        .selectExpr(
            "table_name",
            "count AS n_members",
            "if(count > 1, count, 0) AS shared_titles",
        )
    )
    all_tables = members.sparkSession.range(1).select(
        F.explode(string_array_literal(DIMENSION_TABLES)).alias("table_name")
    )
    counts = union_all([all_tables, usage_counts, title_counts])
    dimension_checks = (
        counts.groupBy("table_name")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in counts.columns[1:]
            )
        )
        .selectExpr(
            "table_name",
            """stack(3, 'orphan_facts', n_facts, orphan_facts,
                        'unused_members', n_members, unused_members,
                        'shared_titles', n_members, shared_titles) AS (check_name, n_checked, n_flagged)""",
        )
    )
    fact_id_check = star.facts.select(
        F.lit(FACT_TABLE),
        F.lit("wrong_id"),
        F.count("*"),
        F.count_if(F.col("fact_id") != surrogate_key(CODE_COLUMNS)),
    )
    return dimension_checks.union(fact_id_check)


def compute_coverage(star: StarSchema) -> DataFrame:
    """Count the expected cells that are complete, partially null, all null or absent per region and period.

    Periods are collected into an array and exploded per region. The array is small and does not grow with the data.
    """
    dimensions = (MOTIVE, POPULATION, MODE, MARGIN)
    n_expected = math.prod(
        star.dimension(dimension).select(F.count("*")).scalar()
        for dimension in dimensions
    )
    periods = star.keys(PERIOD).select(F.collect_list(PERIOD.column)).scalar()
    grid = star.keys(REGION).select(
        "*", periods.alias("periods"), n_expected.alias("n_expected")
    )
    non_null_count_sql = " + ".join(
        f"int({measure} IS NOT NULL)" for measure in MEASURE_COLUMNS
    )
    counts = (
        filter_matched_facts(star.facts, star, *dimensions)
        .withColumn("n_figures", F.expr(non_null_count_sql))
        .groupBy(REGION.column, PERIOD.column)
        .agg(
            F.expr(f"count_if(n_figures = {len(MEASURE_COLUMNS)}) AS n_full"),
            F.expr(
                f"count_if(n_figures > 0 AND n_figures < {len(MEASURE_COLUMNS)}) AS n_partial"
            ),
            F.expr("count_if(n_figures = 0) AS n_blank"),
        )
    )
    return (
        grid.select(
            REGION.column, F.explode("periods").alias(PERIOD.column), "n_expected"
        )
        .join(counts, [REGION.column, PERIOD.column], "left")
        .fillna(0, ["n_full", "n_partial", "n_blank"])
        .selectExpr("*", "n_expected - n_full - n_partial - n_blank AS n_absent")
    )


def reconcile_totals(star: StarSchema) -> DataFrame:
    """Reconcile published yearly trip totals against the sum of their components, across modes and across motives."""
    by_mode = _reconcile_dimension(star, "mode", MODE, star.codes.all_modes)
    return by_mode.union(
        _reconcile_dimension(star, "motive", MOTIVE, star.codes.all_motives)
    )


def _reconcile_dimension(
    star: StarSchema, axis: str, dimension: Dimension, total_member: str
) -> DataFrame:
    group_keys = code_columns_except(MARGIN, dimension)
    is_total = F.col(dimension.column) == total_member
    components = (
        filter_matched_facts(star.estimates.where(~is_total), star, dimension)
        .groupBy(*group_keys)
        .agg(F.count("trips_yearly").alias("n"), F.sum("trips_yearly").alias("trips"))
    )
    return (
        star.estimates.where(is_total)
        .join(components, group_keys, "left")
        .withColumn(
            "n_components",
            star.keys(dimension).where(~is_total).select(F.count("*")).scalar(),
        )
        .selectExpr(
            "*",
            "trips_yearly AS published",
            "coalesce(n, 0) AS n_known",
            "coalesce(trips, 0) AS known_sum",
        )
        .withColumn("allowance", F.expr("0.5 * (n_known + 1)"))
        .selectExpr(
            "fact_id",
            f"'{axis}' AS axis",
            "published",
            "n_known",
            "known_sum",
            """CASE WHEN published IS NULL THEN 'no_total'
                    WHEN known_sum - published > allowance THEN 'excess'
                    WHEN n_known < n_components THEN 'incomplete'
                    WHEN published - known_sum > allowance THEN 'shortfall'
                    ELSE 'ok' END AS status""",
        )
    )


def find_daily_yearly_mismatches(star: StarSchema) -> DataFrame:
    """Return facts whose yearly value differs from 365 times the daily value by more than the rounding tolerance."""
    structs_sql = ", ".join(
        f"struct('{quantity}' AS quantity, {quantity}_daily AS daily_value, "
        f"CAST({quantity}_yearly AS decimal(12, 2)) AS yearly_value, {unit_factor} AS units, {tolerance} AS allowance)"
        for quantity, (unit_factor, tolerance) in _DAILY_TO_YEARLY_CONVERSIONS.items()
    )
    return (
        star.facts.selectExpr("fact_id", f"inline(array({structs_sql}))")
        .where("abs(yearly_value * units - daily_value * 365) > allowance * units")
        .selectExpr(
            "fact_id",
            "quantity",
            "daily_value",
            "yearly_value",
            "double(daily_value * 365) / units AS expected_yearly",
        )
    )


def find_outliers(
    star: StarSchema, threshold: int = 10, min_peers: int = 5
) -> DataFrame:
    """Find yearly trip estimates more than ``threshold`` median absolute deviations from the cross-region median."""
    peer_keys = code_columns_except(MARGIN, REGION)
    facts = star.estimates.where("trips_yearly IS NOT NULL")
    medians = exact_median(facts, peer_keys, "trips_yearly", "median").where(
        F.col("n_rows") >= min_peers
    )
    deviations = facts.join(materialize(medians, "medians"), peer_keys).withColumn(
        "deviation", F.expr("abs(trips_yearly - median)")
    )
    median_deviations = (
        exact_median(deviations, peer_keys, "deviation", "mad")
        .where("mad > 0")
        .drop("n_rows")
    )
    return (
        deviations.join(materialize(median_deviations, "spreads"), peer_keys)
        .where(f"deviation > {threshold} * mad")
        .selectExpr(
            "fact_id",
            "trips_yearly",
            "double(median) AS peer_median",
            "double(mad) AS peer_mad",
            "double(trips_yearly - median) / double(mad) AS score",
        )
    )
