"""Bloom filter joins for key sets that match a small share of a large table but are too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators.tuning import prevent_pushdown
from starcube.scratch import materialize

_KEYS_PER_WORD, _MAX_WORDS = 4, 1024 * 1024
# Each key sets three bits in one 64-bit word. The low 18 bits of its hash select the bits; the rest select the word.
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def split_candidates(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches of ``lookup_df`` on ``keys`` and definite non-matches, without shuffling it.

    Uses a Bloom filter of bounded size. Exceeding its capacity only increases the false positive rate.
    ``lookup_df`` is read twice.
    """
    n_lookup_rows = lookup_df.count()
    if not n_lookup_rows:
        return df.limit(0), df
    word_index = F.pmod(
        F.shiftright("_hash", 18),
        F.lit(min(n_lookup_rows // _KEYS_PER_WORD + 1, _MAX_WORDS)),
    )
    hashes = lookup_df.select(
        F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys)).alias(
            "_hash"
        )
    )
    bloom_filter = F.broadcast(
        materialize(
            hashes.groupBy(word_index.alias("_word")).agg(
                F.expr(f"bit_or({_BITS}) AS _bits")
            )
        )
    )
    hashed = df.withColumn("_hash", prevent_pushdown(F.xxhash64(*keys)))
    might_match = (word_index == F.col("_word")) & F.expr(f"(~_bits & ({_BITS})) = 0")
    return hashed.join(bloom_filter, might_match, "left_semi").drop(
        "_hash"
    ), hashed.join(bloom_filter, might_match, "left_anti").drop("_hash")


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left semi join, shuffling only the rows of ``df`` that pass the Bloom filter."""
    return split_candidates(df, lookup_df, keys)[0].join(
        lookup_df, list(keys), "left_semi"
    )
