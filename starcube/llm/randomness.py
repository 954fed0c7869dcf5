"""Statistical tests, as Spark expressions, of whether a token was drawn at random from its encoding's alphabet."""

from __future__ import annotations

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcube.llm.frames import let

# Alphabets of common encodings. Order matters: a token matches the first alphabet that contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Chi-squared bins, coarse enough to keep the expected counts adequate even for short tokens.
_CHAR_CLASSES = ("[0-9+/_-]", "[A-Z]", "[aeiou]", "[b-df-hj-np-tv-z]")
_MIN_P_VALUE = 1e-30


def infer_encoding(token: Column) -> Column:
    """Return the encoding's ``name``, ``alphabet`` and character class proportions (``cells``), or null if unknown."""

    def to_struct(name: str, alphabet: str) -> Column:
        proportions = ", ".join(
            f"{len(re.findall(pattern, alphabet)) / len(alphabet)}D"
            for pattern in _CHAR_CLASSES
        )
        return F.expr(
            f"named_struct('name', '{name}', 'alphabet', '{alphabet}', 'cells', array({proportions}))"
        )

    return F.coalesce(
        *(
            F.when(token.rlike(f"^[{re.escape(chars)}]++$"), to_struct(name, chars))
            for name, chars in ENCODINGS.items()
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda total, value: total + F.coalesce(value, F.lit(0))
    )


def _sum_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    return _array_sum(
        F.transform(values, lambda value, i: combine(value, F.get(values, i + 1)))
    )


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function at ``z`` (Abramowitz and Stegun, 26.2.16)."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        upper_tail = (
            0.39894228
            * F.exp(-z * z / 2)
            * t
            * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
        )
        return F.when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function at ``statistic`` with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _symbol_uniformity_test(values: Column, n_symbols: Column) -> Column:
    """Return the p-value of a chi-squared test that all symbols of the alphabet are equally frequent."""
    n = F.size(values)
    counts = F.transform(
        F.array_distinct(values),
        lambda value: n - F.size(F.array_remove(values, value)),
    )
    sum_of_squares = _array_sum(F.transform(counts, lambda count: F.pow(count, 2)))
    return chi_squared_tail(sum_of_squares * n_symbols / n - n, n_symbols - 1)


def _char_class_frequency_test(token: Column, proportions: Column) -> Column:
    """Return the p-value of a chi-squared test that character class frequencies match the alphabet's proportions."""
    observed = F.array(
        *(F.regexp_count(token, F.lit(pattern)) for pattern in _CHAR_CLASSES)
    )
    expected = F.transform(proportions, lambda proportion: proportion * F.length(token))
    statistic = _array_sum(
        F.zip_with(
            observed, expected, lambda n, mean: F.try_divide(F.pow(n - mean, 2), mean)
        )
    )
    return chi_squared_tail(statistic, F.size(F.array_remove(proportions, 0.0)) - 1)


def _runs_test(centred: Column) -> Column:
    """Return the runs test p-value. A random token switches between alphabet halves with probability 1/2."""
    n_pairs = F.size(centred) - 1
    sign_changes = _sum_adjacent_pairs(
        centred, lambda left, right: (left * right < 0).cast("int")
    )
    return 2 * normal_tail(
        F.greatest(F.abs(2 * sign_changes - n_pairs) - 1, F.lit(0)) / F.sqrt(n_pairs)
    )


def _serial_correlation_test(centred: Column, n_symbols: Column) -> Column:
    """Return the p-value of a test that adjacent symbols are uncorrelated."""
    variance = (n_symbols * n_symbols - 1) / 12
    sum_of_products = _sum_adjacent_pairs(centred, lambda left, right: left * right)
    return 2 * normal_tail(
        F.abs(sum_of_products) / (variance * F.sqrt(F.size(centred) - 1))
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return the p-values of the symbol uniformity, character class frequency, runs and serial correlation tests.

    The token must have at least two characters.
    """
    n_symbols = F.length(encoding["alphabet"])
    centred = F.transform(
        F.split(token, ""),
        lambda char: F.position(char, encoding["alphabet"]) - (n_symbols + 1) / 2,
    )
    return let(
        centred,
        lambda values: F.array(
            _symbol_uniformity_test(values, n_symbols),
            _char_class_frequency_test(token, encoding["cells"]),
            _runs_test(values),
            _serial_correlation_test(values, n_symbols),
        ),
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the ``run_randomness_tests`` p-values with Fisher's method. Small values indicate a non-random token."""
    logs = F.transform(
        run_randomness_tests(token, encoding),
        lambda p: F.log(F.greatest(p, F.lit(_MIN_P_VALUE))),
    )
    return chi_squared_tail(-2 * _array_sum(logs), F.lit(8))
