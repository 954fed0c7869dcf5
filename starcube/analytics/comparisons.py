"""Rankings, shares and ratios that compare segments, modes and regions.

Window partitions span only motives or only modes. The fact table has one row per cell, so partition size is bounded
by that dimension's cardinality. Groups that grow with the number of regions are never used as window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.analytics.selection import with_titles
from starcube.functions.figures import safe_divide, rounded_mean
from starcube.model import (
    MARGIN,
    MODE,
    MOTIVE,
    PERIOD,
    REGION,
    SEGMENT_COLUMNS,
    code_columns_except,
)
from starcube.operators.ordered import rank_descending
from starcube.scratch import materialize
from starcube.sources.tables import StarSchema


def rank_segments(star: StarSchema) -> DataFrame:
    """Rank segments by mean yearly distance within each mode. Ties share a rank."""
    means = (
        star.estimates.where(F.col(MOTIVE.column) == star.codes.all_motives)
        .where("distance_yearly IS NOT NULL")
        .groupBy(MODE.column, *SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("n_periods"),
            rounded_mean("distance_yearly").alias("mean_km"),
        )
    )
    return rank_descending(
        materialize(means, "means"), [MODE.column], "mean_km", "km_rank"
    )


def get_top_motives(star: StarSchema, k: int = 3) -> DataFrame:
    """Return the top ``k`` motives by trips for each segment and period."""
    partition_keys = [*SEGMENT_COLUMNS, PERIOD.column]
    facts = star.estimates.where(
        (F.col(MODE.column) == star.codes.all_modes)
        & (F.col(MOTIVE.column) != star.codes.all_motives)
    )
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("trips_yearly"), MOTIVE.column
    )
    return (
        with_titles(facts.where("trips_yearly IS NOT NULL"), star, travel_motive=MOTIVE)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= k)
        .select(
            *partition_keys, "place", MOTIVE.column, "travel_motive", "trips_yearly"
        )
    )


def modal_split(star: StarSchema) -> DataFrame:
    """Compute each mode's share of non-null trips and kilometres per motive, segment and period."""
    all_modes_window = Window.partitionBy(*code_columns_except(MODE, MARGIN))
    return star.estimates.where(F.col(MODE.column) != star.codes.all_modes).select(
        *code_columns_except(MARGIN),
        safe_divide(
            F.col("trips_yearly"), F.sum("trips_yearly").over(all_modes_window)
        ).alias("trip_share"),
        safe_divide(
            F.col("distance_yearly"), F.sum("distance_yearly").over(all_modes_window)
        ).alias("km_share"),
        F.count("trips_yearly").over(all_modes_window).alias("n_modes"),
    )


def compute_trip_length_and_speed(star: StarSchema) -> DataFrame:
    """Compute mean trip length, duration and speed across all regions as ratios of the yearly sums."""
    trips = F.sum("trips_yearly")
    km = F.sum("distance_yearly")
    hours = F.sum("time_yearly")
    return (
        star.estimates.where(
            "trips_yearly > 0 AND distance_yearly > 0 AND time_yearly > 0"
        )
        .groupBy(*code_columns_except(MARGIN, REGION))
        .agg(
            F.count("*").alias("n_regions"),
            safe_divide(km, trips).alias("km_per_trip"),
            safe_divide(60 * hours, trips).alias("minutes_per_trip"),
            safe_divide(km, hours).alias("km_per_hour"),
        )
    )


def region_vs_country(star: StarSchema) -> DataFrame:
    """Index each regional yearly distance against the corresponding national value (country = 100)."""
    join_keys = code_columns_except(MARGIN, REGION)
    is_country = F.col(REGION.column) == star.codes.country
    country = (
        star.estimates.where(is_country)
        .groupBy(*join_keys)
        .agg(F.max("distance_yearly").alias("country_km"))
    )
    return (
        star.estimates.where(~is_country)
        .join(materialize(country, "country"), join_keys, "left")
        .select(
            "fact_id",
            REGION.column,
            F.col("distance_yearly").alias("distance_km"),
            "country_km",
            safe_divide(100 * F.col("distance_yearly"), F.col("country_km")).alias(
                "km_index"
            ),
        )
    )


def compute_distance_quantiles(star: StarSchema, accuracy: int = 1_000) -> DataFrame:
    """Approximate p10, p50 and p90 of yearly distance per motive, mode and period, with rank error ``1 / accuracy``."""
    group_keys = [MOTIVE.column, MODE.column, PERIOD.column]
    quantiles = F.percentile_approx("distance_yearly", [0.1, 0.5, 0.9], accuracy)
    return (
        star.estimates.where("distance_yearly IS NOT NULL")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_values"), quantiles.alias("q"))
        .selectExpr(
            *group_keys, "n_values", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )
