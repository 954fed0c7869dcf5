"""String helpers for whitespace trimming, null placeholder removal and keyword search in titles."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including no-break spaces and the separators U+001C to U+001F. U+3000 is the highest code point.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_ASCII_WHITESPACE = "".join(filter(str.isascii, WHITESPACE))
_PADDING_PATTERN = r"[\s\x1c-\x1f\x85\p{Z}]*+"

# Placeholders that upstream tools write for a member's missing values.
NULL_PLACEHOLDERS = ("", "nan", "None")


def strip(column: str) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` alone removes only plain spaces."""
    # btrim scans its entire character list at each end of a value, so use the shorter list for ASCII values.
    trim_chars = f"if(octet_length({column}) = length({column}), '{_ASCII_WHITESPACE}', '{WHITESPACE}')"
    return F.expr(f"btrim(trim({column}), {trim_chars})")


def build_padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches ``pattern`` with optional leading and trailing whitespace."""
    return rf"\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z"


def null_if_placeholder(column: str) -> Column:
    return F.expr(f"if({column} IN {NULL_PLACEHOLDERS}, NULL, {column})")


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    # Escape the brace because Spark substitutes ${name} with a config value, even inside quotes.
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def string_array_literal(values: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(sql_text, values))}) AS array<string>)")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def contains_any(column: str, keywords: Iterable[str]) -> Column:
    """Check whether the column contains any keyword, using a case-insensitive substring match."""
    return F.expr(
        " OR ".join(
            f"contains(lower({column}), {sql_text(word.lower())})" for word in keywords
        )
        or "false"
    )


def lookup_value(column: str, mapping: Mapping[str, str]) -> Column:
    """Look up each value in a static mapping; unmapped values become null."""
    cases = " ".join(
        f"WHEN {sql_text(key)} THEN {sql_text(value)}" for key, value in mapping.items()
    )
    return F.expr(f"CASE {column} {cases} END")


def surrogate_key(columns: Iterable[str]) -> Column:
    """Return the MD5 hex digest of the pipe-delimited columns. Nulls are encoded as ``nan`` to preserve position."""
    parts = ", ".join(f"coalesce({column}, 'nan')" for column in columns)
    return F.expr(f"md5(concat_ws('|', {parts}))")
