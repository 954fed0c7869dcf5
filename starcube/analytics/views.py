"""Denormalized, unpivoted, pivoted and rolled-up views of the cube, plus dimension member search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.analytics.selection import total, with_titles
from starcube.etl.validation import unpivot_codes
from starcube.functions.text import string_array_literal
from starcube.model import (
    MEASURE_COLUMNS,
    MARGIN,
    MEASURES,
    MODE,
    MOTIVE,
    PERIOD,
    POPULATION,
    REGION,
    SEGMENT_COLUMNS,
    code_columns_except,
)
from starcube.sources.tables import StarSchema


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Return the facts with their six dimension keys replaced by member titles."""
    title_columns = {
        "travel_motive": MOTIVE,
        "population_segment": POPULATION,
        "travel_mode": MODE,
        "margin": MARGIN,
        "region": REGION,
        "year": PERIOD,
    }
    return with_titles(star.facts, star, **title_columns).select(
        "fact_id", *title_columns, *MEASURE_COLUMNS
    )


def unpivot_measures(star: StarSchema) -> DataFrame:
    """Return one row per fact and non-null measure, with its unit and time basis (daily or yearly)."""
    structs_sql = ", ".join(
        f"struct('{measure.column}' AS measure, CAST({measure.column} AS decimal(12, 2)) AS amount, "
        f"'{measure.unit}' AS unit, '{measure.time_basis}' AS time_basis)"
        for measure in MEASURES
    )
    return star.facts.selectExpr("fact_id", f"inline(array({structs_sql}))").where(
        "amount IS NOT NULL"
    )


def pivot_trips_by_period(
    star: StarSchema, period_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot yearly trips by period. ``period_columns`` maps each period key to its output column name."""
    series_keys = code_columns_except(MARGIN, PERIOD)
    pivot_exprs = (
        F.max(F.when(F.col(PERIOD.column) == period, F.col("trips_yearly"))).alias(name)
        for period, name in period_columns.items()
    )
    return star.estimates.groupBy(*series_keys).agg(*pivot_exprs)


def compute_subtotals(star: StarSchema) -> DataFrame:
    """Sum the detail cells over modes, over motives and over both, per segment and period."""
    total_members = {
        MOTIVE.column: star.codes.all_motives,
        MODE.column: star.codes.all_modes,
    }
    details = star.estimates
    for column, total_member in total_members.items():
        details = details.where(F.col(column) != total_member)
    group_keys = [*SEGMENT_COLUMNS, PERIOD.column]
    return (
        details.groupingSets(
            [[*group_keys, MOTIVE.column], [*group_keys, MODE.column], group_keys],
            *group_keys,
            *total_members,
        )
        .agg(
            F.expr("count(*) AS n_cells"),
            F.expr("count_if(trips_yearly IS NULL) AS n_missing"),
            total("trips_yearly", "total_trips"),
            total("distance_yearly", "total_km"),
            total("time_yearly", "total_hours"),
        )
        .fillna(total_members)
    )


def count_facts_by_code(star: StarSchema) -> DataFrame:
    """Return ``n_facts`` per referenced ``table_name`` and ``member_key``, including keys with no matching member."""
    return (
        unpivot_codes(star.facts)
        .groupBy("table_name", F.col("code").alias("member_key"))
        .agg(F.count("*").alias("n_facts"))
    )


def count_facts_by_member(star: StarSchema) -> DataFrame:
    """Return every dimension member with the number of facts that reference it."""
    members = star.members.drop("ingested_at")
    return members.join(
        count_facts_by_code(star), ["table_name", "member_key"], "left"
    ).fillna({"n_facts": 0})


def search_members(star: StarSchema, keywords: Sequence[str]) -> DataFrame:
    """Return members and fact counts per keyword found in the title. An unmatched keyword yields a placeholder row."""
    keyword_column = F.explode(string_array_literal(dict.fromkeys(keywords))).alias(
        "word"
    )
    matches = star.members.select(
        keyword_column, "table_name", "member_key", "title"
    ).where(F.contains(F.lower("title"), F.lower("word")))
    unmatched = (
        matches.sparkSession.range(1)
        .select(keyword_column)
        .subtract(matches.select("word").distinct())
    )
    return (
        matches.join(count_facts_by_code(star), ["table_name", "member_key"], "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .fillna({"table_name": "", "member_key": "", "n_facts": 0})
        .select(*matches.columns, "n_facts")
    )
