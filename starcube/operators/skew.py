"""Salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``_salt`` with as many values as shuffle partitions. Hashing keeps it deterministic across task retries."""
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df)))
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join with a salt derived from ``salt_by`` to distribute hot keys in ``skewed_df`` across partitions.

    Each ``lookup_df`` row is replicated only for the salts that occur with its key, so rare keys add no extra copies.
    """
    salted = with_salt(skewed_df, salt_by)
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
