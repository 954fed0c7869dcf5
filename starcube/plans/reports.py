"""Jobs that answer the business questions and publish derived views of the stored star schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starcube.analytics import questions, standard_reports, views
from starcube.analytics.selection import (
    COMMUTING_KEYWORDS,
    CYCLING_KEYWORDS,
    EDUCATION_KEYWORDS,
    SHOPPING_KEYWORDS,
    WEST_KEYWORDS,
)
from starcube.scratch import scratch_path
from starcube.sinks.versions import SnapshotTable
from starcube.sources.tables import read_star

REPORT_WORDS = (
    *SHOPPING_KEYWORDS,
    *WEST_KEYWORDS,
    *CYCLING_KEYWORDS,
    *COMMUTING_KEYWORDS,
    *EDUCATION_KEYWORDS,
    "2022",
)


def shopping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report 1: yearly shopping trips by mode and region, over all years."""
    return standard_reports.shopping_trips(read_star(spark, data_dir))


def west_bike_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report 2: the top ten groups by kilometres cycled in the west or to work."""
    return standard_reports.west_bike_km(read_star(spark, data_dir))


def rare_motives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report 3: the three least frequent motives of 2022 among the top eight segments by cycling distance."""
    return standard_reports.rare_motives(read_star(spark, data_dir))


def education_avg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report 4: mean trips per year for the ten segments with the lowest education travel time."""
    return standard_reports.education_avg_trips(read_star(spark, data_dir))


def shopping_trips_by_urbanisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1, without double counting: shopping trips by mode and urbanisation class."""
    return questions.shopping_trips_by_urbanisation(read_star(spark, data_dir))


def west_bike_commuters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2, with all three filters applied: the top ten western segments by distance cycled to work."""
    return questions.west_bike_commuters(read_star(spark, data_dir))


def top_cyclists_rare_motives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3, without double counting: the least frequent motives among the top segments by cycling distance."""
    return questions.top_cyclists_rare_motives(read_star(spark, data_dir))


def low_education_time_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4, without double counting: mean trips for the segments with the lowest education travel time."""
    return questions.low_education_time_trips(read_star(spark, data_dir))


def join_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a denormalized fact table with the titles of all six dimensions."""
    denormalized_facts = views.denormalize_facts(read_star(spark, data_dir))
    snapshot_table = SnapshotTable(
        spark, target or scratch_path(spark, "wide_facts"), denormalized_facts.schema
    )
    snapshot_table.replace(denormalized_facts)
    return snapshot_table.read()


def member_search(
    spark: SparkSession, data_dir: str, words: Sequence[str] = REPORT_WORDS
) -> DataFrame:
    """Search dimension member titles by keyword and return each match with its fact count."""
    return views.search_members(read_star(spark, data_dir), words)


def measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the six measures into one row per observation, with its unit."""
    return views.unpivot_measures(read_star(spark, data_dir))


def period_pivot_report(
    spark: SparkSession, data_dir: str, years: Iterable[int] = range(2017, 2023)
) -> DataFrame:
    """Pivot yearly trips, with motives and modes as rows and years as columns."""
    return views.pivot_trips_by_period(
        read_star(spark, data_dir), {f"Y{year}": f"trips_{year}" for year in years}
    )


def mobility_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up detail-level facts into subtotals over motives, modes and both."""
    return views.compute_subtotals(read_star(spark, data_dir))
