"""Confidence intervals and year-over-year trends.

A *series* is the set of facts with the same motive, population, mode and region. It has one row per period and margin,
so window partitions by series stay small regardless of table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.analytics.selection import with_year
from starcube.functions.figures import safe_divide
from starcube.model import MARGIN, PERIOD, code_columns_except
from starcube.sources.tables import StarSchema

SERIES_KEYS = code_columns_except(MARGIN, PERIOD)


def _with_previous_year(df: DataFrame, **columns: str) -> DataFrame:
    """Add each column's previous-year value, named after its keyword argument. Null if that year is missing."""
    previous_year_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("year").rangeBetween(-1, -1)
    )
    return df.withColumns(
        {
            name: F.max(column).over(previous_year_window)
            for name, column in columns.items()
        }
    )


def _pivot_margins(star: StarSchema, **margins: str) -> DataFrame:
    """Pivot yearly trips per series and period into one column per margin, named after its keyword argument."""
    margin = F.col(MARGIN.column)
    pivot_exprs = (
        F.max(F.when(margin == code, F.col("trips_yearly"))).alias(name)
        for name, code in margins.items()
    )
    return (
        star.facts.where(margin.isin(*margins.values()))
        .groupBy(*SERIES_KEYS, PERIOD.column)
        .agg(*pivot_exprs)
    )


def get_confidence_intervals(star: StarSchema) -> DataFrame:
    """Return each yearly trip estimate with its 95% confidence bounds and a consistency status."""
    codes = star.codes
    intervals = _pivot_margins(
        star,
        estimate=codes.estimate,
        lower_bound=codes.lower_bound,
        upper_bound=codes.upper_bound,
    )
    status_sql = """
        CASE WHEN estimate IS NULL OR lower_bound IS NULL OR upper_bound IS NULL THEN 'incomplete'
             WHEN estimate BETWEEN lower_bound AND upper_bound THEN 'ok'
             ELSE 'inconsistent' END"""
    relative_width = safe_divide(F.expr("upper_bound - lower_bound"), F.col("estimate"))
    return intervals.withColumns(
        {"status": F.expr(status_sql), "relative_width": relative_width}
    )


def year_over_year(star: StarSchema) -> DataFrame:
    """Compute the year-over-year change in each yearly trip estimate."""
    trips = with_year(star.estimates, star).withColumnRenamed("trips_yearly", "trips")
    return (
        _with_previous_year(trips, previous_trips="trips")
        .selectExpr(
            "fact_id",
            "year",
            "trips",
            "previous_trips",
            "trips - previous_trips AS trips_change",
        )
        .withColumn(
            "change_ratio", safe_divide(F.col("trips_change"), F.col("previous_trips"))
        )
    )


def find_significant_changes(star: StarSchema) -> DataFrame:
    """Find years whose 95% confidence interval for trips does not overlap the previous year's."""
    bounds = _pivot_margins(
        star, low=star.codes.lower_bound, high=star.codes.upper_bound
    )
    valid_bounds = with_year(bounds, star).where("low <= high")
    return (
        _with_previous_year(valid_bounds, previous_low="low", previous_high="high")
        .selectExpr(
            *SERIES_KEYS,
            "year",
            "if(low > previous_high, 'up', 'down') AS direction",
            "greatest(low - previous_high, previous_low - high) AS gap",
        )
        .where("gap > 0")
    )


def forecast_distance(star: StarSchema, min_years: int = 3) -> DataFrame:
    """Fit a least-squares trend to each series' yearly distance and forecast one year past its last observation."""
    distances = with_year(star.estimates.where("distance_yearly IS NOT NULL"), star)
    return (
        distances.withColumn("km", F.col("distance_yearly").cast("double"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr("count(*) AS n_years"),
            F.expr("regr_slope(km, year) AS slope_km"),
            F.expr("max(year) + 1 AS forecast_year"),
            F.expr(
                "avg(km) + regr_slope(km, year) * (max(year) + 1 - avg(year)) AS forecast_km"
            ),
        )
        .where(F.col("n_years") >= min_years)
    )
