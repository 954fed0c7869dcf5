"""Build slowly changing dimension (SCD Type 2) history with validity intervals from a log of states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.operators.ordered import running_total
from starcube.operators.upsert import deduplicate_by_key
from starcube.scratch import materialize, materialize_large

# A key is hot if it has more rows than the average per task, clamped to these bounds.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 1_000_000
_SAMPLED_ROWS_PER_TASK = 1_000


def build_version_history(
    states: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
    rows_per_task: int | None = None,
) -> DataFrame:
    """Return one row per key and ``version_no``, with the ``tracked`` columns, ``valid_from`` and ``valid_to``.

    A version starts at a key's first state, sorted by ``order_by``, and at each change. Comparison is null-safe.
    ``states`` must have a non-null ``valid_from``. Keys with more than about ``rows_per_task`` states are
    range-partitioned across tasks.
    """
    log = materialize(
        states.select(*dict.fromkeys([*keys, *order_by, *tracked, "valid_from"])),
        "states",
    ).select(
        *keys,
        F.struct(*order_by).alias("position"),
        F.struct(*tracked).alias("state"),
        "valid_from",
    )
    n_rows = log.count()
    rows_per_task = rows_per_task or _choose_rows_per_task(log, n_rows)
    hot_keys, n_hot_rows = (
        _find_hot_keys(log, keys, rows_per_task)
        if n_rows > rows_per_task
        else (None, 0)
    )
    if n_hot_rows:
        regular_versions = _build_versions(
            log.join(hot_keys, list(keys), "left_anti"), keys
        )
        hot_versions = _build_sliced_versions(
            log.join(hot_keys, list(keys), "left_semi"),
            keys,
            2 * n_hot_rows // rows_per_task,
        )
        versions = regular_versions.unionByName(
            hot_versions.select(*regular_versions.columns)
        )
    else:
        versions = _build_versions(log, keys)
    return versions.select(
        *keys, F.col("version_no").cast("int"), "state.*", "valid_from", "valid_to"
    )


def get_state_transitions(
    states: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
    rows_per_task: int | None = None,
) -> DataFrame:
    """Return each ``state`` after a key's first, with the ``previous`` one, as structs of the ``tracked`` columns.

    ``states`` must have a ``batch`` column. Only the last state per key and batch is kept, unless the batch is null.
    Rows are shuffled once, except for hot keys, which are range-partitioned as in ``build_version_history``.
    """
    log = materialize_large(
        states.select(*dict.fromkeys([*keys, *order_by, *tracked, "batch"])), "states"
    ).select(
        *keys,
        F.struct(*order_by).alias("position"),
        F.struct(*tracked).alias("state"),
        "batch",
    )
    n_rows = log.count()
    rows_per_task = rows_per_task or _choose_rows_per_task(log, n_rows)
    hot_keys, n_hot_rows = (
        _find_hot_keys(log, keys, rows_per_task)
        if n_rows > rows_per_task
        else (None, 0)
    )
    regular_df = log.join(hot_keys, list(keys), "left_anti") if n_hot_rows else log
    transitions = (
        regular_df.repartition(*keys)
        .withColumn(
            "superseded",
            F.lead(F.lit(True)).over(
                Window.partitionBy(*keys, "batch").orderBy("position")
            ),
        )
        .where("batch IS NULL OR superseded IS NULL")
        .select(
            *keys,
            "state",
            F.lag("state")
            .over(Window.partitionBy(*keys).orderBy("position"))
            .alias("previous"),
        )
    )
    if n_hot_rows:
        hot_df = log.join(hot_keys, list(keys), "left_semi")
        latest = deduplicate_by_key(
            hot_df.where("batch IS NOT NULL"),
            [*keys, "batch"],
            ["position"],
            ["position", "state"],
        )
        deduplicated = hot_df.where("batch IS NULL").unionByName(
            latest.drop("n_records")
        )
        partitioned = _range_partition(
            deduplicated, keys, 2 * n_hot_rows // rows_per_task
        )
        transitions = transitions.unionByName(
            _with_adjacent_value(partitioned, keys, "state", -1, "previous").select(
                *transitions.columns
            )
        )
    return transitions.where("previous IS NOT NULL")


def _choose_rows_per_task(log: DataFrame, n_rows: int) -> int:
    average = n_rows // int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(average, _MIN_ROWS_PER_TASK), _MAX_ROWS_PER_TASK)


def _find_hot_keys(
    log: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[DataFrame | None, int]:
    """Return the keys with too many rows for one task, and their approximate total row count.

    Both are estimated from a sample. Misclassifying a key changes its code path but not the result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    counts = log.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = counts.where(F.col("count") > rows_per_task * fraction)
    n_sampled = hot_keys.agg(F.sum("count")).first()[0]
    return (
        (materialize(hot_keys.drop("count"), "hot_keys"), int(n_sampled / fraction))
        if n_sampled
        else (None, 0)
    )


def _build_versions(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("position")
    return (
        log.withColumn("previous", F.lag("state").over(window))
        .where("NOT state <=> previous")
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "valid_to": F.lead("valid_from").over(window),
            }
        )
    )


def _range_partition(
    log: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    partitioned = materialize(log).repartitionByRange(n_partitions, *keys, "position")
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def _build_sliced_versions(
    log: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    # Deduplicate first, because range partitioning cannot split identical rows.
    partitioned = _range_partition(log.distinct(), keys, n_partitions)
    changes = materialize(
        _with_adjacent_value(partitioned, keys, "state", -1, "previous").where(
            "NOT state <=> previous"
        )
    )
    versions = _with_adjacent_value(changes, keys, "valid_from", 1, "valid_to")
    return running_total(versions, keys, "slice", ["position"], F.lit(1), "version_no")


def _with_adjacent_value(
    df: DataFrame, keys: Sequence[str], column: str, offset: int, output_column: str
) -> DataFrame:
    """Add the lag (``offset`` -1) or lead (1) of a non-null ``column``, including across slice boundaries."""
    slice_key = [*keys, "slice"]
    boundary_value = (F.max_by if offset < 0 else F.min_by)(column, "position")
    adjacent_boundaries = (
        df.groupBy(*slice_key)
        .agg(boundary_value.alias("edge"))
        .select(
            *slice_key,
            F.lead("edge", offset)
            .over(Window.partitionBy(*keys).orderBy("slice"))
            .alias("across"),
        )
    )
    adjacent_in_slice = F.lead(column, offset).over(
        Window.partitionBy(*slice_key).orderBy("position")
    )
    joined = df.withColumn(output_column, adjacent_in_slice).join(
        adjacent_boundaries, slice_key
    )
    return joined.withColumn(output_column, F.coalesce(output_column, "across")).drop(
        "across"
    )
