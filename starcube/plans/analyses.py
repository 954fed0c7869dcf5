"""Analytics and data quality jobs over the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.analytics import audits, comparisons, regions, trends
from starcube.sources.tables import read_star


def segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all segments by mean yearly distance within each mode."""
    return comparisons.rank_segments(read_star(spark, data_dir))


def top_motives_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most common travel motives per segment and period."""
    return comparisons.get_top_motives(read_star(spark, data_dir))


def modal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mode's share of trips and kilometres per motive, segment and period."""
    return comparisons.modal_split(read_star(spark, data_dir))


def trip_length_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive mean trip length, duration and speed from the yearly measures."""
    return comparisons.compute_trip_length_and_speed(read_star(spark, data_dir))


def region_vs_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each regional estimate as an index relative to the national value."""
    return comparisons.region_vs_country(read_star(spark, data_dir))


def margin_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each estimate with its 95% confidence bounds, and flag inconsistent intervals."""
    return trends.get_confidence_intervals(read_star(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in yearly trips for each series."""
    return trends.year_over_year(read_star(spark, data_dir))


def significant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find year-over-year changes that exceed the sampling error."""
    return trends.find_significant_changes(read_star(spark, data_dir))


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each yearly distance series and forecast one year ahead."""
    return trends.forecast_distance(read_star(spark, data_dir))


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check integrity constraints that plain files cannot enforce, and flag duplicate titles that reports would merge."""
    return audits.check_integrity(read_star(spark, data_dir))


def cube_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cube completeness per region and period."""
    return audits.compute_coverage(read_star(spark, data_dir))


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published totals with the sums of their components."""
    return audits.reconcile_totals(read_star(spark, data_dir))


def daily_yearly_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose daily and yearly measures disagree by more than the rounding tolerance."""
    return audits.find_daily_yearly_mismatches(read_star(spark, data_dir))


def outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trip estimates that are outliers relative to the other regions."""
    return audits.find_outliers(read_star(spark, data_dir))


def region_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the region hierarchy from the region descriptions."""
    return regions.region_ancestors(read_star(spark, data_dir))


def region_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's trips with those of all its descendant regions."""
    return regions.aggregate_subregion_trips(read_star(spark, data_dir))
