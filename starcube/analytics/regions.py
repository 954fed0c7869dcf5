"""Region hierarchy, parsed from a line in each description because the publisher provides it nowhere else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.text import strip
from starcube.model import MODE, MOTIVE, PERIOD, POPULATION, REGION
from starcube.operators.hierarchy import find_ancestors
from starcube.operators.skew import salted_join
from starcube.scratch import materialize
from starcube.sources.tables import StarSchema

_PARENT_LINE_PATTERN = r"(?:\A|\n)Lies in:([^\n]*)"


def get_region_parents(star: StarSchema) -> DataFrame:
    """Return each region's ``node``, ``title`` and the ``parent`` from its description (null if not a known region)."""
    parsed_parent = F.get(
        F.regexp_extract_all("description", F.lit(_PARENT_LINE_PATTERN), 1), 0
    )
    regions = (
        star.dimension(REGION)
        .withColumn("named", parsed_parent)
        .withColumn("named", strip("named"))
    )
    parents = star.dimension(REGION).selectExpr(
        "member_key AS named", "member_key AS parent"
    )
    joined = salted_join(regions, parents, ["named"], "member_key", "left")
    return joined.selectExpr("member_key AS node", "title", "parent")


def region_ancestors(star: StarSchema) -> DataFrame:
    """Return one row per region and ancestor, at any depth."""
    edges = materialize(get_region_parents(star), "links")
    ancestor_lookup = edges.selectExpr(
        "node AS ancestor", "title AS ancestor_title", "parent IS NULL AS is_root"
    )
    ancestor_pairs = salted_join(
        find_ancestors(edges), ancestor_lookup, ["ancestor"], "node"
    )
    key_exprs = f"node AS {REGION.column}", "ancestor AS ancestor_key"
    return ancestor_pairs.selectExpr(*key_exprs, "depth", "ancestor_title", "is_root")


def aggregate_subregion_trips(star: StarSchema) -> DataFrame:
    """Aggregate yearly trips per resident over each region's descendants by period, alongside its own value."""
    codes = star.codes
    region_trips = star.estimates.where(
        (F.col(MOTIVE.column) == codes.all_motives)
        & (F.col(POPULATION.column) == codes.whole_population)
        & (F.col(MODE.column) == codes.all_modes)
        & F.isnotnull("trips_yearly")
    ).selectExpr(f"{REGION.column} AS node", PERIOD.column, "trips_yearly AS trips")
    subregion_stats = (
        region_trips.join(find_ancestors(get_region_parents(star)), "node")
        .groupBy(F.col("ancestor").alias("node"), PERIOD.column)
        .agg(
            F.expr("count(*) AS n_regions"),
            F.expr("double(sum(trips)) / count(*) AS mean_trips"),
            F.expr("min(trips) AS min_trips"),
            F.expr("max(trips) AS max_trips"),
        )
    )
    own_trips = region_trips.withColumnRenamed("trips", "own_trips")
    return subregion_stats.join(
        own_trips, ["node", PERIOD.column], "left"
    ).withColumnRenamed("node", REGION.column)
