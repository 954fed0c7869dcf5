"""Queries for the four business questions, using only point estimates and without double counting totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.analytics.selection import (
    COMMUTING_KEYWORDS,
    CYCLING_KEYWORDS,
    EDUCATION_KEYWORDS,
    SHOPPING_KEYWORDS,
    WEST_KEYWORDS,
    filter_by_cohort,
    filter_by_title,
    total,
    with_titles,
)
from starcube.functions.figures import rounded_mean
from starcube.functions.text import contains_any
from starcube.model import MODE, MOTIVE, PERIOD, POPULATION, REGION, SEGMENT_COLUMNS
from starcube.operators.ordered import bottom_k, rank_first_k, top_k
from starcube.sources.tables import StarSchema


def shopping_trips_by_urbanisation(star: StarSchema) -> DataFrame:
    """Sum shopping trips for the whole population across all years, by mode and urbanisation class."""
    codes = star.codes
    facts = star.estimates.where(
        (F.col(POPULATION.column) == codes.whole_population)
        & (F.col(MODE.column) != codes.all_modes)
        & F.col(REGION.column).isin(*codes.urbanisation_classes)
    )
    totals = (
        filter_by_title(facts, star, MOTIVE, SHOPPING_KEYWORDS)
        .groupBy(MODE.column, REGION.column)
        .agg(
            total("trips_yearly", "total_trips"),
            F.expr("count_if(trips_yearly IS NULL) AS n_missing"),
        )
    )
    return with_titles(
        totals, star, travel_mode=MODE, urbanization_level=REGION
    ).select(
        MODE.column,
        REGION.column,
        "travel_mode",
        "urbanization_level",
        "total_trips",
        "n_missing",
    )


def west_bike_commuters(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the top ``k`` western segments by distance cycled to work."""
    commutes = filter_by_title(
        filter_by_title(star.estimates, star, MODE, CYCLING_KEYWORDS),
        star,
        MOTIVE,
        COMMUTING_KEYWORDS,
    )
    totals = (
        commutes.where(F.isnotnull("distance_yearly"))
        .groupBy(*SEGMENT_COLUMNS)
        .agg(total("distance_yearly", "total_km"))
    )
    west_totals = with_titles(totals, star, region=REGION).where(
        contains_any("region", WEST_KEYWORDS)
    )
    return rank_first_k(
        west_totals.select(*SEGMENT_COLUMNS, "region", "total_km"),
        [F.negative("total_km"), *SEGMENT_COLUMNS],
        k,
    )


def top_cyclists_rare_motives(
    star: StarSchema, period: str = "Y2022", cohort_size: int = 8, k: int = 3
) -> DataFrame:
    """Return the ``k`` motives with the fewest trips in ``period`` among the top segments by cycling distance."""
    is_total_motive = F.col(MOTIVE.column) == star.codes.all_motives
    cycling_facts = filter_by_title(
        star.estimates.where(is_total_motive), star, MODE, CYCLING_KEYWORDS
    )
    cycling_totals = (
        cycling_facts.where(F.isnotnull("distance_yearly"))
        .groupBy(*SEGMENT_COLUMNS)
        .agg(total("distance_yearly", "km"))
    )
    all_modes_facts = star.estimates.where(
        ~is_total_motive
        & (F.col(MODE.column) == star.codes.all_modes)
        & (F.col(PERIOD.column) == period)
    )
    motive_totals = (
        filter_by_cohort(
            all_modes_facts.where(F.isnotnull("trips_yearly")),
            top_k(cycling_totals, "km", cohort_size, ties=SEGMENT_COLUMNS),
        )
        .groupBy(MOTIVE.column)
        .agg(total("trips_yearly", "total_trips"))
    )
    labelled_totals = with_titles(motive_totals, star, travel_reason=MOTIVE).select(
        MOTIVE.column, "travel_reason", "total_trips"
    )
    return rank_first_k(labelled_totals, ["total_trips", MOTIVE.column], k)


def low_education_time_trips(star: StarSchema, cohort_size: int = 10) -> DataFrame:
    """Compute mean yearly trips per period for the segments with the lowest positive education travel time."""
    all_modes_facts = star.estimates.where(F.col(MODE.column) == star.codes.all_modes)
    education_hours = (
        filter_by_title(all_modes_facts, star, MOTIVE, EDUCATION_KEYWORDS)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(total("time_yearly", "hours"))
    )
    cohort = bottom_k(
        education_hours.where("hours > 0"), "hours", cohort_size, ties=SEGMENT_COLUMNS
    )
    return (
        filter_by_cohort(
            all_modes_facts.where(F.col(MOTIVE.column) == star.codes.all_motives),
            cohort,
        )
        .groupBy(PERIOD.column)
        .agg(
            F.count("trips_yearly").alias("n_segments"),
            rounded_mean("trips_yearly").alias("avg_trips"),
        )
    )
