"""Top-k, running totals, ranks and medians that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.scratch import materialize

# At this width, a slice holds at most a million distinct scale-2 values, and decimal(12,2) spans two million slices.
_SLICE_WIDTH = 10_000


def top_k(df: DataFrame, column: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by ``column``, in descending order with nulls first, as in PostgreSQL."""
    return df.orderBy(F.desc_nulls_first(column), *ties).limit(k)


def bottom_k(df: DataFrame, column: str, k: int, ties: Sequence[str]) -> DataFrame:
    """Return the bottom ``k`` rows by ``column``, in ascending order with nulls last."""
    return df.orderBy(F.asc_nulls_last(column), *ties).limit(k)


def rank_first_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based rank in ``place``. Only those rows are moved to a single partition."""
    entry = F.struct(
        F.struct(*order_by).alias("position"), F.struct(*df.columns).alias("row")
    )
    top_entries = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries.select(F.posexplode("entries")).select(
        "col.row.*", (F.col("pos") + 1).alias("place")
    )


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    slice_column: str,
    order_by: Sequence[str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the cumulative sum of ``amount`` per group by ``order_by``, including the current row.

    ``slice_column`` must partition each group into bounded, contiguous ranges of that ordering. Rows are summed within
    their slice, and only the slice totals are summed across the group. ``df`` is read twice.
    """
    slice_key = [*group_by, slice_column]
    preceding_slices = (
        Window.partitionBy(*group_by)
        .orderBy(slice_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*slice_key)
        .agg(F.sum(amount).alias("_slice_total"))
        .select(
            *slice_key,
            F.coalesce(F.sum("_slice_total").over(preceding_slices), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    running_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn(output_column, F.sum(amount).over(running_window))
        .join(offsets, slice_key)
        .withColumn(output_column, F.col(output_column) + F.col("_offset"))
        .drop("_offset")
    )


def compute_value_positions(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Compute the position of each distinct value of a non-null decimal column within its group.

    Returns one row per group and value, with the number of rows below it (``n_below``), equal to it (``n_equal``)
    and above it (``n_above``). Counts are pre-aggregated before the shuffle, and groups are partitioned by value range.
    """
    slice_key = [*group_by, "_slice"]
    slice_window = Window.partitionBy(*slice_key)
    counts = materialize(
        df.groupBy(*group_by, column)
        .agg(F.count("*").alias("n_equal"))
        .withColumn("_slice", F.floor(F.col(column) / _SLICE_WIDTH))
        .withColumn("_through", F.sum("n_equal").over(slice_window.orderBy(column)))
    )
    group_window = Window.partitionBy(*group_by)
    slice_offsets = (
        counts.groupBy(*slice_key)
        .agg(F.sum("n_equal").alias("_rows"))
        .select(
            *slice_key,
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_rows")
            ).alias("_offset"),
            F.sum("_rows").over(group_window).alias("_total"),
        )
    )
    return counts.join(slice_offsets, slice_key).selectExpr(
        *group_by,
        column,
        "_offset + _through - n_equal AS n_below",
        "n_equal",
        "_total - _offset - _through AS n_above",
    )


def rank_descending(
    df: DataFrame, group_by: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add ``output_column``: the descending rank within each group, like SQL ``RANK()``. ``df`` is read twice."""
    ranks = compute_value_positions(df, group_by, column).selectExpr(
        *group_by, column, f"n_above + 1 AS {output_column}"
    )
    return df.join(ranks, [*group_by, column]).select(*df.columns, output_column)


def exact_median(
    df: DataFrame, group_by: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Return each group's ``n_rows`` and median (``output_column``), averaging the middle two values if needed."""
    return (
        compute_value_positions(df, group_by, column)
        .where("abs(n_below - n_above) <= n_equal")
        .groupBy(*group_by)
        .agg(
            F.expr("max(n_below + n_equal + n_above)").alias("n_rows"),
            F.expr(f"(min({column}) + max({column})) * 0.5").alias(output_column),
        )
    )
