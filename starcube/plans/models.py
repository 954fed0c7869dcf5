"""Estimation, clustering and inference jobs on the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.analytics import comparisons, imputation, segments, withheld
from starcube.scratch import materialize
from starcube.sources.tables import read_star


def withheld_cell_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit disclosure risk by finding withheld values that can be derived from published totals."""
    return withheld.audit_disclosure_risk(read_star(spark, data_dir))


def withheld_cell_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate withheld trip values by iterative proportional fitting to the published totals."""
    return withheld.estimate_by_raking(read_star(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of yearly distance across segments, by motive, mode and period."""
    return comparisons.compute_distance_quantiles(read_star(spark, data_dir))


def similar_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar segments for each segment, based on travel mode share."""
    return segments.find_similar_segments(read_star(spark, data_dir))


def segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the segments into four groups by travel mode share."""
    return segments.cluster_segments(read_star(spark, data_dir))


def impute_missing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn to estimate missing yearly trips, and log the error on held-out cells beside that of a baseline."""
    predictions = materialize(
        imputation.impute_trips(read_star(spark, data_dir)), "predictions"
    )
    imputation.evaluate_holdout(predictions)
    return predictions.drop("baseline_trips")
