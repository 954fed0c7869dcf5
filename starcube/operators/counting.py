"""Bitmap-based exact distinct counts that avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_distinct_ids_by_bucket(
    df: DataFrame,
    group_by: Sequence[str],
    id_column: str,
    output_column: str,
    *aggregates: Column,
) -> DataFrame:
    """Count distinct integer ids per group and bucket. Summing ``output_column`` gives a group's exact distinct count.

    Each bucket covers 64 consecutive ids, aggregated into one bitmap. If the table is roughly sorted by id, this
    aggregation happens before the shuffle. Any additional ``aggregates`` are computed per group and bucket.
    """
    bitmap = f"bit_or(shiftleft(1L, int({id_column} & 63)))"
    return (
        df.groupBy(*group_by, F.shiftright(id_column, 6).alias("_word"))
        .agg(F.expr(f"bit_count({bitmap}) AS {output_column}"), *aggregates)
        .drop("_word")
    )
