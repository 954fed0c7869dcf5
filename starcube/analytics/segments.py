"""Similarity search and clustering of segments by travel mode profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.model import MODE, MOTIVE, POPULATION, REGION, SEGMENT_COLUMNS
from starcube.operators.clustering import assign_clusters
from starcube.operators.neighbours import find_nearest_neighbours
from starcube.scratch import materialize
from starcube.sources.tables import StarSchema


def build_mode_profiles(star: StarSchema) -> DataFrame:
    """Build an L1-normalized ``vector`` of mean yearly trips per mode for each segment that has trips."""
    facts = star.estimates.where(
        (F.col(MOTIVE.column) == star.codes.all_motives)
        & (F.col(MODE.column) != star.codes.all_modes)
    ).where("trips_yearly >= 0")
    means = materialize(
        facts.groupBy(*SEGMENT_COLUMNS, MODE.column).agg(
            F.expr("avg(bigint(trips_yearly * 100)) AS cents")
        )
    )
    sorted_modes = means.agg(F.sort_array(F.collect_set(MODE.column)).alias("modes"))
    mode_indices = materialize(
        sorted_modes.selectExpr(
            f"posexplode(modes) AS (place, {MODE.column})", "size(modes) AS n_modes"
        )
    )
    return (
        means.join(mode_indices, MODE.column)
        .groupBy(*SEGMENT_COLUMNS, "n_modes")
        .agg(F.expr("map_from_entries(collect_list(struct(place, cents))) AS cents_at"))
        .withColumn(
            "means",
            F.expr(
                "transform(sequence(0, n_modes - 1), place -> coalesce(cents_at[place], 0D))"
            ),
        )
        .withColumn("total", F.expr("aggregate(means, 0D, (a, b) -> a + b)"))
        .where("total > 0")
        .selectExpr(
            *SEGMENT_COLUMNS, "transform(means, mean -> mean / total) AS vector"
        )
    )


def find_similar_segments(star: StarSchema, k: int = 5) -> DataFrame:
    """Find each segment's ``k`` approximate nearest neighbours among other regions' profiles for its population."""
    points = build_mode_profiles(star).withColumnsRenamed(
        {POPULATION.column: "group", REGION.column: "id"}
    )
    return find_nearest_neighbours(points, k).toDF(
        *SEGMENT_COLUMNS, "peer_region_key", "profile_distance"
    )


def cluster_segments(star: StarSchema, k: int = 4) -> DataFrame:
    """Group segments into ``k`` clusters by mode profile."""
    return assign_clusters(build_mode_profiles(star), k).drop("vector")
