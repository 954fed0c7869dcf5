"""Parse numeric values from raw, possibly padded strings and perform exact arithmetic on stored decimals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starcube.functions.text import build_padded_pattern

# A cast alone would also accept strings such as 1d, 0x1p3 and NaN.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# The publisher marks a withheld value with a dot and a provisional value with one or two trailing asterisks.
WITHHELD_SYMBOL = "."
PROVISIONAL_SUFFIX_PATTERN = r"\*{1,2}"

# Without an exponent, a number of up to this many characters fits every stored decimal type.
_FAST_PATH_MAX_LENGTH = 8


def number_text(text: Column) -> Column:
    """Extract a plain, finite decimal number as a string that is safe to cast, or null if there is none.

    Casting the result to a decimal rounds the original digits. Casting via double would round 1.005 to 1.00.
    """
    numeric_string = _extract_number_before("", text)
    value = numeric_string.try_cast("double")
    # Normalize zeros, because a decimal cast rejects 0e99 and processes every digit of 1e-999999.
    return F.when(value == 0, value.cast("string")).when(
        F.abs(value) < math.inf, numeric_string
    )


def extract_numeric_strings(columns: Sequence[str]) -> Column:
    """Return an array with the ``number_text`` of each string column. Convert its elements with ``try_cast``.

    Nearly all rows contain only short values made of digits and dots. A fast path skips the per-value regex for
    these rows, as it would take several times as long as the rest of the cleaning. The cast rejects malformed
    values such as 1.2.3.
    """
    all_short = " AND ".join(
        f"coalesce(octet_length(trim({column})), 0) <= {_FAST_PATH_MAX_LENGTH}"
        for column in columns
    )
    use_fast_path = F.expr(
        rf"{all_short} AND concat_ws('', {', '.join(columns)}) RLIKE r'\A[0-9. ]*\z'"
    )
    # Casting the common symbols would also return null, but only after an expensive internal exception.
    trimmed = (
        F.expr(f"if(trim({column}) IN ('', '{WITHHELD_SYMBOL}'), NULL, trim({column}))")
        for column in columns
    )
    return F.when(use_fast_path, F.array(*trimmed)).otherwise(
        F.transform(F.array(*map(F.expr, columns)), number_text)
    )


def overflows_type(column: str, target_type: DecimalType) -> Column:
    """Check whether a value from ``extract_numeric_strings`` overflows ``target_type`` after rounding. Never null."""
    return F.expr(f"""
        ((octet_length({column}) > {_FAST_PATH_MAX_LENGTH} OR contains({column}, 'e') OR contains({column}, 'E'))
         AND try_cast({column} AS {target_type.simpleString()}) IS NULL) IS TRUE""")


def is_number(text: Column, suffix_pattern: str = "") -> Column:
    """Return true for a plain, finite decimal number followed by ``suffix_pattern``, otherwise false or null."""
    return (
        F.abs(_extract_number_before(suffix_pattern, text).try_cast("double"))
        < math.inf
    )


def classify_symbol(symbol: Column) -> Column:
    """Classify a stripped, non-numeric string as ``empty``, ``withheld``, ``provisional`` or ``junk``."""
    return (
        F.when(symbol.isNull() | (symbol == ""), "empty")
        .when(symbol == WITHHELD_SYMBOL, "withheld")
        .when(is_number(symbol, PROVISIONAL_SUFFIX_PATTERN), "provisional")
        .otherwise("junk")
    )


def _extract_number_before(suffix_pattern: str, text: Column) -> Column:
    return F.get(
        F.regexp_extract_all(
            text, F.lit(build_padded_pattern(f"({NUMBER_PATTERN}){suffix_pattern}")), 1
        ),
        0,
    )


def rounded_mean(column: str) -> Column:
    """Aggregate a decimal column to its exact mean, rounded once to two decimal places (half away from zero).

    ``avg`` and decimal division both round their result, and double rounding can be off by 0.01,
    so the mean is computed in whole cents using integer division.
    """
    total = f"sum({column})"
    count = f"nullif(count({column}), 0)"
    cents = f"(200 * {total} + if({total} < 0, -{count}, {count})) div (2 * {count})"
    return F.expr(f"CAST(({cents}) * 0.01 AS decimal(12, 2))")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
