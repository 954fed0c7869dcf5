"""Performance tuning helpers that affect query execution without changing results."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fact rows expand to about 20 times their on-disk size in a sort or a hash table.
SPLIT_BYTES = 16 * 1024 * 1024
_FILES_PER_SPLIT = 512
_UNKNOWN_BYTES = 2**60

_SPLIT = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_WIDTH = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_COALESCED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_lock = threading.Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Limit task size within this context, so that the task count scales with the input size.

    Each task scans at most ``SPLIT_BYTES``, from one file or many small ones, and shuffles start with two partitions
    per split of ``inputs``. Settings that already produce smaller tasks are kept. The original configuration is
    restored when the session's last active context exits.
    """
    num_partitions = 2 * sum(map(_estimate_scanned_bytes, inputs)) // SPLIT_BYTES
    with _lock:
        if spark not in _original_settings:
            _original_settings[spark] = {
                name: spark.conf.get(name, None)
                for name in (_SPLIT, _OPEN_COST, _WIDTH)
            }
        for name, max_bytes in {
            _SPLIT: SPLIT_BYTES,
            _OPEN_COST: SPLIT_BYTES // _FILES_PER_SPLIT,
        }.items():
            if _parse_byte_size(spark.conf.get(name)) > max_bytes:
                spark.conf.set(name, max_bytes)
        if num_partitions > int(
            spark.conf.get(_WIDTH, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_WIDTH, num_partitions)
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                for name, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


@contextmanager
def bounded_shuffle_reads(spark: SparkSession) -> Iterator[None]:
    """Apply ``bounded_tasks`` and also cap the target size of coalesced shuffle partitions at ``SPLIT_BYTES``.

    Spark coalesces by compressed size, so highly compressible data would otherwise give each task more rows to sort.
    """
    with bounded_tasks(spark):
        with _lock:
            _original_settings[spark].setdefault(
                _COALESCED, spark.conf.get(_COALESCED, None)
            )
            if _parse_byte_size(spark.conf.get(_COALESCED)) > SPLIT_BYTES:
                spark.conf.set(_COALESCED, SPLIT_BYTES)
        yield


def _estimate_scanned_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of ``rows``, ignoring those of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def spread(df: DataFrame, *partition_columns: Column | str) -> DataFrame:
    """Repartition a file scan across all cores if it would use at most half of them. Larger scans are not shuffled.

    Passing evenly distributed ``partition_columns`` avoids the sort that Spark adds before round-robin partitioning.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_columns)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job. An unknown size yields a huge value."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def prevent_pushdown(column: Column) -> Column:
    """Wrap ``column`` in an expression that blocks predicate pushdown.

    Pushing a filter through a projection inlines the projection's expressions once per reference, which
    multiplies the cost of parsing text. The condition used here is always true but is treated as
    non-deterministic, so the optimizer neither inlines the expression nor pushes a filter below it.
    """
    return F.when(F.expr("spark_partition_id() >= 0"), column)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter ``rows`` by ``condition`` without predicate pushdown, to avoid recomputing expensive columns."""
    return (
        rows.withColumn("_keep", prevent_pushdown(condition))
        .where("_keep")
        .drop("_keep")
    )
