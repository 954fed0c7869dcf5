"""The four standard reports.

These keep their legacy definitions so that results stay comparable: they group by title and aggregate estimates,
confidence bounds and total members together. ``questions`` answers the same questions without double counting.

Facts are pre-aggregated by key before joining to regions, the only dimension that may be too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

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
from starcube.operators.ordered import bottom_k, top_k
from starcube.operators.reshape import union_all
from starcube.sources.tables import StarSchema


def shopping_trips(
    star: StarSchema, motive_words: Iterable[str] = SHOPPING_KEYWORDS
) -> DataFrame:
    """Sum yearly shopping trips across all years by mode and region title, in descending order."""
    shopping_facts = filter_by_title(star.facts, star, MOTIVE, motive_words)
    totals_by_key = shopping_facts.groupBy(MODE.column, REGION.column).agg(
        total("trips_yearly", "trips")
    )
    return (
        with_titles(totals_by_key, star, travel_mode=MODE, urbanization_level=REGION)
        .groupBy("travel_mode", "urbanization_level")
        .agg(total("trips", "total_trips"))
        .orderBy(F.desc_nulls_first("total_trips"))
    )


def west_bike_km(
    star: StarSchema,
    region_words: Iterable[str] = WEST_KEYWORDS,
    motive_words: Iterable[str] = COMMUTING_KEYWORDS,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` groups by distance, matching either *bike* in the west or *bicycle* to work."""
    title_columns = {
        "region": REGION,
        "population_segment": POPULATION,
        "travel_mode": MODE,
        "travel_motive": MOTIVE,
    }
    cycling_facts = filter_by_title(star.facts, star, MODE, CYCLING_KEYWORDS)
    totals_by_key = cycling_facts.groupBy(
        *(dimension.column for dimension in title_columns.values())
    ).agg(total("distance_yearly", "km"))
    is_west_bike = contains_any("travel_mode", ["bike"]) & contains_any(
        "region", region_words
    )
    is_bicycle_commute = contains_any("travel_mode", ["bicycle"]) & contains_any(
        "travel_motive", motive_words
    )
    totals_by_title = (
        with_titles(totals_by_key, star, **title_columns)
        .where(is_west_bike | is_bicycle_commute)
        .groupBy(*title_columns)
        .agg(total("km", "total_km"))
    )
    return top_k(totals_by_title, "total_km", k, ties=list(title_columns))


def rare_motives(
    star: StarSchema,
    mode_words: Iterable[str] = CYCLING_KEYWORDS,
    year: str = "2022",
    cohort_size: int = 8,
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` motives with the fewest trips in ``year`` among the top segments by cycling distance."""
    cycling_totals = (
        filter_by_title(star.facts, star, MODE, mode_words)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(total("distance_yearly", "km"))
    )
    cohort_facts = filter_by_cohort(
        star.facts, top_k(cycling_totals, "km", cohort_size, ties=SEGMENT_COLUMNS)
    )
    motive_totals = (
        with_titles(
            filter_by_title(cohort_facts, star, PERIOD, [year]),
            star,
            travel_reason=MOTIVE,
        )
        .groupBy("travel_reason")
        .agg(total("trips_yearly", "total_trips"))
        .where("total_trips IS NOT NULL")
    )
    return bottom_k(motive_totals, "total_trips", k, ties=["travel_reason"])


def education_avg_trips(
    star: StarSchema,
    motive_words: Iterable[str] = EDUCATION_KEYWORDS,
    cohort_size: int = 10,
) -> DataFrame:
    """Compute mean yearly trips by year for the segments with the lowest positive education travel time."""
    education_hours = (
        filter_by_title(star.facts, star, MOTIVE, motive_words)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(total("time_yearly", "hours"))
    )
    cohort = bottom_k(
        education_hours.where("hours > 0"), "hours", cohort_size, ties=SEGMENT_COLUMNS
    )
    return (
        with_titles(filter_by_cohort(star.facts, cohort), star, year=PERIOD)
        .groupBy("year")
        .agg(rounded_mean("trips_yearly").alias("avg_trips"))
        .orderBy("year")
    )


REPORTS = {
    "q1": shopping_trips,
    "q2": west_bike_km,
    "q3": rare_motives,
    "q4": education_avg_trips,
}


def build_all_reports(star: StarSchema) -> DataFrame:
    """Union the four reports into one DataFrame with ``report``, up to four labels and ``amount``."""

    def align_schema(name: str, report: DataFrame) -> DataFrame:
        *labels, amount = report.columns
        padded_labels = labels + ["''"] * (4 - len(labels))
        return report.selectExpr(
            f"'{name}' AS report",
            *(
                f"{label} AS label_{index}"
                for index, label in enumerate(padded_labels, start=1)
            ),
            f"CAST({amount} AS decimal(22, 2)) AS amount",
        )

    return union_all(
        align_schema(name, build_report(star)) for name, build_report in REPORTS.items()
    )
