"""Spark session configuration for the CLI. Library functions use the session passed to them."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default open cost of 4 MB per file limits a task to 32 exports, however small they are.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike the default INT96, this encoding has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One load exceeds the default codegen cache of 100 classes, so a stream would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression takes longer than a small load itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "starcube") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Set master, memory and partition counts via ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"
