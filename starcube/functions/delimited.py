"""Split delimited text into records and fields.

Spark's CSV reader requires the same separator and header for all files in a scan. Here they vary
by file and by section within a file, so they are handled as ordinary columns.

Most text can be split directly on line breaks and separators. Regex parsing is several times
slower, so it is used only where quoting requires it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid stack overflows on long fields. %1$s is the separator.
_RECORD = r'(?:[^"\n]++|"[^"]*+"?)++'
_FIELD = r'"?((?<=")(?:[^"]++|"[^"%1$s]*+")*+|[^%1$s]*+)"?%1$s'
_FIELD_THAT_NEEDS_ITS_QUOTES = r'%1$s(?:"[^"%1$s]*+(?!"%1$s)|[^"%1$s]++")'
_MARKER = r'\A *+"([^"]++)" *+\z'

# A quote not closed within this many bytes is treated as unterminated. This is near the practical row size limit.
MAX_RECORD_BYTES = 256 * 1024 * 1024


def split_records(text: str) -> Column:
    """Split text into records at unquoted line breaks, dropping blank records and any leading byte order mark.

    An unterminated record (see ``is_runaway``) is truncated to its first line, which then has an unpaired quote.
    """
    without_bom = (
        f"if(startswith({text}, '\N{BYTE ORDER MARK}'), substring({text}, 2), {text})"
    )
    normalized = F.expr(rf"replace(replace({without_bom}, '\r\n', '\n'), '\r', '\n')")

    def truncate_unterminated(record: Column) -> Column:
        is_unterminated = is_runaway(
            _count_char_bytes(F.lit('"'), record), F.octet_length(record)
        )
        return F.when(is_unterminated, F.substring_index(record, "\n", 1)).otherwise(
            record
        )

    def parse_records(lines: Column) -> Column:
        regex_records = F.transform(
            F.regexp_extract_all(normalized, F.lit(_RECORD), 0), truncate_unterminated
        )
        return F.when(F.exists(lines, has_unpaired_quote), regex_records).otherwise(
            lines
        )

    # Wrap the lines in a single-element array to avoid splitting the text twice.
    return F.filter(
        F.transform(F.array(F.split(normalized, "\n")), parse_records)[0], is_filled
    )


def is_runaway(n_quotes: Column, n_bytes: Column) -> Column:
    """Return whether a record is unterminated: it has an unpaired quote or exceeds ``MAX_RECORD_BYTES``."""
    return (n_quotes % 2 == 1) | (n_bytes > MAX_RECORD_BYTES)


def is_filled(record: Column | str) -> Column:
    return F.trim(record) != ""


def has_unpaired_quote(line: Column | str) -> Column:
    """Return whether a multiline quoted field starts or ends on this line."""
    return _count_char_bytes(F.lit('"'), line) % 2 == 1


def marker_name(record: Column | str) -> Column:
    """Extract the name from a section marker (a record with just one quoted name), or null for other records."""
    return F.get(F.regexp_extract_all(record, F.lit(_MARKER), 1), 0)


def build_dialect(separator: str) -> Column:
    """Build the dialect struct used to split fields: a single-character separator and its derived regex patterns."""
    escaped = F.regexp_replace(separator, r"\p{Punct}", r"\\$0")
    return F.struct(
        F.col(separator).alias("separator"),
        escaped.alias("at_separator"),
        F.format_string(_FIELD, escaped).alias("field"),
        F.format_string(_FIELD_THAT_NEEDS_ITS_QUOTES, escaped).alias("needs_quotes"),
    )


def split_fields(record: Column | str, dialect: Column) -> Column:
    """Split a record into fields without their outer quotes. Use ``field_text`` to unescape the required fields."""
    is_simple = (
        F.regexp_instr(
            F.concat(dialect.separator, record, dialect.separator), dialect.needs_quotes
        )
        == 0
    )
    regex_fields = F.regexp_extract_all(
        F.concat(record, dialect.separator), dialect.field, 1
    )
    return F.when(
        is_simple, F.split(F.replace(record, F.lit('"')), dialect.at_separator)
    ).otherwise(regex_fields)


def has_more_fields(record: Column, dialect: Column, n_fields: Column) -> Column:
    """Return whether a record has more than ``n_fields`` fields, splitting it only if it has enough separators."""
    return (_count_char_bytes(dialect.separator, record) >= n_fields) & (
        F.size(split_fields(record, dialect)) > n_fields
    )


def field_text(field: str) -> str:
    """Return SQL that unescapes doubled quotes in a split field and converts an empty string to null."""
    return f"""nullif(replace({field}, '""', '"'), '')"""


def _count_char_bytes(character: Column, text: Column | str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, character))
