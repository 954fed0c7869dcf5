"""Parsing delimited files that hold one table each, or a series of named sections with a table each.

The result has one row per data record, numbered by ``record_no`` from 1 and split into ``fields``.
Every table, even one without a header, also has a row with ``record_no`` 0. All rows describe their table:

``export_id``, ``section_no``, ``section_name``
    where the table is; a file of one table has section 1 and no name
``issued_at``
    when its export was issued
``header``, ``n_rows``
    its column names and its number of data records
``status``
    ``repeat`` if an earlier section of the file has its name; ``broken`` if it has no header, a record longer
    than the header or a quote that is never closed; otherwise ``ok``

A small file is parsed within one row, with no shuffle at all. A large one is parsed block by block,
so no file has to fit into one task. Both follow one rule for where records end, and give the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.functions.delimited import (
    build_dialect,
    field_text,
    has_more_fields,
    has_unpaired_quote,
    is_filled,
    is_runaway,
    marker_name,
    split_fields,
    split_records,
)
from starcube.functions.text import sql_text, string_array_literal
from starcube.operators.ordered import running_total
from starcube.operators.tuning import prevent_pushdown
from starcube.scratch import materialize
from starcube.sources.text_files import TextFiles

TABLE_COLUMNS = (
    "export_id",
    "issued_at",
    "section_no",
    "section_name",
    "status",
    "header",
    "n_rows",
)
_TABLE_KEY = ["export_id", "section_no"]
_TABLE_METADATA_COLUMNS = (*TABLE_COLUMNS, "places", "dialect")


def parse_tables(
    files: TextFiles,
    exports: DataFrame,
    sectioned: bool,
    sections: Sequence[str] = (),
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the files of ``exports``, which has ``export_id``, ``issued_at`` and the ``separator`` of each.

    If ``sections`` are named, all others are passed over. ``columns`` maps headers to the names under which
    their ``field`` is added.
    """
    columns = columns or {}
    dialects = exports.select(
        "export_id", "issued_at", build_dialect("separator").alias("dialect")
    )
    parsed = _parse_whole_files(
        files.small_texts().join(dialects, "export_id"), sectioned, sections, columns
    )
    if files.has_large_files:
        # Large files are far fewer than exports. Once that is measured, their lines are joined without a shuffle.
        dialects = materialize(
            dialects.join(files.listing().where("is_large"), "export_id", "left_semi"),
            "dialects",
        )
        in_blocks = _parse_blocks(
            _records_from_lines(files.large_lines()), dialects, sectioned, columns
        )
        parsed = parsed.unionByName(_filter_sections(in_blocks, sections))
    parsed = parsed.withColumn("fields", split_fields("record", F.col("dialect")))
    picks = (
        f"{field_text(f'get(fields, places[{n}])')} AS {name}"
        for n, name in enumerate(columns.values())
    )
    return parsed.selectExpr(*TABLE_COLUMNS, "record_no", "fields", *picks)


def select_tables(parsed: DataFrame) -> DataFrame:
    """One row per table, readable or not."""
    return parsed.where("record_no = 0").select(*TABLE_COLUMNS)


def select_records(parsed: DataFrame) -> DataFrame:
    """The data records of the readable tables."""
    return parsed.where("record_no > 0 AND status = 'ok'")


def field(name: str) -> Column:
    """A record's text under the first header that equals the SQL expression ``name``; null if there is none."""
    return F.expr(field_text(f"get(fields, {_header_index_sql(name)})"))


def missing_headers(names: Iterable[str]) -> Column:
    """Those of ``names`` that a table's header lacks; all of them if there is no such table."""
    return F.array_except(string_array_literal(names), F.coalesce("header", F.array()))


def _header_index_sql(name: str) -> str:
    return f"int(array_position(header, {name})) - 1"


def _with_table_metadata(tables: DataFrame, headers: Iterable[str]) -> DataFrame:
    """Add what all rows of a table share, and the ``places`` of the wanted headers among its fields."""
    status = """CASE WHEN is_repeat THEN 'repeat'
                     WHEN n_records = 0 OR has_long_record OR is_unclosed THEN 'broken'
                     ELSE 'ok' END AS status"""
    header = f"coalesce(transform(first_fields, name -> {field_text('name')}), array()) AS header"
    places = ", ".join(_header_index_sql(sql_text(name)) for name in headers)
    described = tables.selectExpr(
        "*", status, header, "greatest(n_records - 1L, 0L) AS n_rows"
    )
    return described.selectExpr("*", f"CAST(array({places}) AS array<int>) AS places")


def _filter_sections(tables: DataFrame, sections: Sequence[str]) -> DataFrame:
    return tables.where(F.col("section_name").isin(*sections)) if sections else tables


def _parse_whole_files(
    texts: DataFrame, sectioned: bool, sections: Sequence[str], headers: Iterable[str]
) -> DataFrame:
    files = texts.withColumn("records", prevent_pushdown(split_records("text")))
    dialect = F.col("dialect")
    if sectioned:
        tables = _filter_sections(_split_at_markers(files), sections)
    else:
        tables = files.selectExpr(
            "*", "1 AS section_no", "string(NULL) AS section_name", "false AS is_repeat"
        )
    has_long_record = F.exists(
        "records",
        lambda record: has_more_fields(record, dialect, F.size("first_fields")),
    )
    tables = tables.withColumn(
        "first_fields", split_fields(F.get("records", 0), dialect)
    ).withColumns(
        {
            "n_records": F.size("records"),
            "has_long_record": prevent_pushdown(has_long_record),
            "is_unclosed": has_unpaired_quote(F.try_element_at("records", F.lit(-1))),
        }
    )
    return (
        _with_table_metadata(tables, headers)
        .selectExpr(
            *_TABLE_METADATA_COLUMNS, "posexplode_outer(records) AS (record_no, record)"
        )
        .withColumn("record_no", F.expr("coalesce(record_no, 0L)"))
    )


def _split_at_markers(files: DataFrame) -> DataFrame:
    return (
        files.withColumn("names", prevent_pushdown(F.transform("records", marker_name)))
        .withColumn(
            "starts",
            F.expr(
                "array_compact(transform(names, (name, i) -> if(name IS NULL, NULL, i + 1)))"
            ),
        )
        .selectExpr(
            "export_id",
            "issued_at",
            "dialect",
            """inline(transform(starts, (start, i) -> struct(
                   i + 1 AS section_no,
                   element_at(names, start) AS section_name,
                   array_position(names, element_at(names, start)) < start AS is_repeat,
                   slice(records, start + 1, coalesce(get(starts, i + 1) - 1, size(records)) - start) AS records)))""",
        )
    )


def _records_from_lines(lines: DataFrame) -> DataFrame:
    """The records of large files, with a ``position`` that rises by one from record to record within a ``block``."""
    with_line_breaks = materialize(
        lines.where(has_unpaired_quote("line")).select("export_id").distinct()
    )
    records = (
        lines.where(is_filled("line"))
        .selectExpr(
            "export_id",
            "block",
            "monotonically_increasing_id() AS position",
            "line AS record",
        )
        .join(with_line_breaks, "export_id", "left_anti")
    )
    if with_line_breaks.isEmpty():
        return records
    numbered = lines.withColumn("position", F.monotonically_increasing_id())
    return records.unionByName(
        _join_continued_lines(numbered.join(with_line_breaks, "export_id", "left_semi"))
    )


def _join_continued_lines(lines: DataFrame) -> DataFrame:
    """A line continues the record before it if an odd number of quotes precedes it in the file."""
    lines = materialize(
        lines.withColumn("flips", has_unpaired_quote("line").cast("int"))
    )
    lines = materialize(_with_running_count(lines, F.col("flips"), "flips_so_far"))
    lines = lines.withColumn("continues", F.expr("(flips_so_far - flips) % 2 = 1"))
    lines = _truncate_oversized_records(
        materialize(
            _with_running_count(lines, F.expr("int(NOT continues)"), "record_seq")
        )
    )
    in_order = F.sort_array(F.collect_list(F.struct("block", "position", "line")))
    return (
        lines.groupBy("export_id", "record_seq")
        .agg(
            F.min("block").alias("block"),
            F.array_join(in_order["line"], "\n").alias("record"),
        )
        .where(is_filled("record"))
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy("export_id", "block").orderBy("record_seq")
            ),
        )
        .drop("record_seq")
    )


def _truncate_oversized_records(lines: DataFrame) -> DataFrame:
    """Drop all but the first line of each runaway record. It is measured block by block, and never gathered."""
    keys = ["export_id", "record_seq", "block", "continues"]
    record = Window.partitionBy("export_id", "record_seq")
    parts = (
        lines.where("continues OR flips = 1")
        .groupBy(*keys)
        .agg(
            F.sum("flips").alias("flips"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
        )
        .withColumn(
            "is_runaway",
            is_runaway(F.sum("flips").over(record), F.sum("bytes").over(record) - 1),
        )
    )
    return lines.join(
        materialize(parts.where("is_runaway AND continues").select(*keys)),
        keys,
        "left_anti",
    )


def _with_running_count(rows: DataFrame, amount: Column, name: str) -> DataFrame:
    return running_total(rows, ["export_id"], "block", ["position"], amount, name)


def _parse_blocks(
    records: DataFrame, dialects: DataFrame, sectioned: bool, headers: Iterable[str]
) -> DataFrame:
    # Blocks and positions depend on how a scan is split, so they are fixed before anything reads them twice.
    marker = marker_name("record") if sectioned else F.lit(None).cast("string")
    records = materialize(records.withColumn("marker", marker), "records")
    if sectioned:
        records = _with_running_count(
            records, F.isnotnull("marker").cast("int"), "section_no"
        )
        records = materialize(
            records.where("section_no > 0").withColumn(
                "section_no", F.expr("int(section_no)")
            )
        )
    else:
        records = records.withColumn("section_no", F.lit(1))

    # A stretch is the part of a table that lies in one block.
    stretches = materialize(
        records.join(dialects, "export_id")
        .groupBy(*_TABLE_KEY, "block")
        .agg(
            F.expr("max(marker) AS section_name"),
            F.expr("count_if(marker IS NULL) AS n_records"),
            F.expr("min(position) FILTER (WHERE marker IS NULL) AS first_position"),
            F.expr(
                "min_by(record, position) FILTER (WHERE marker IS NULL) AS first_record"
            ),
            F.max(F.size(split_fields("record", F.col("dialect")))).alias("widest"),
            F.bool_or(has_unpaired_quote("record")).alias("is_unclosed"),
        ),
        "stretches",
    )
    # A file of one table has that table even if all its lines are blank.
    blank = dialects.selectExpr("export_id", "1 AS section_no", "0L AS n_records")
    parts = (
        stretches
        if sectioned
        else stretches.unionByName(blank, allowMissingColumns=True)
    )
    tables = materialize(
        _with_table_metadata(_merge_section_fragments(parts, dialects), headers).select(
            *_TABLE_METADATA_COLUMNS
        ),
        "tables",
    )
    records_so_far = F.sum("n_records").over(
        Window.partitionBy(*_TABLE_KEY).orderBy("block")
    )
    shift = records_so_far - F.col("n_records") - F.col("first_position")
    data_rows = (
        records.where("marker IS NULL")
        .join(
            stretches.select(*_TABLE_KEY, "block", shift.alias("shift")),
            [*_TABLE_KEY, "block"],
        )
        .join(tables, _TABLE_KEY)
        .selectExpr(*_TABLE_METADATA_COLUMNS, "position + shift AS record_no", "record")
        .where("record_no > 0")
    )
    return data_rows.unionByName(
        tables.withColumn("record_no", F.lit(0)), allowMissingColumns=True
    )


def _merge_section_fragments(stretches: DataFrame, dialects: DataFrame) -> DataFrame:
    first_of_its_name = F.min("section_no").over(
        Window.partitionBy("export_id", "section_name")
    )
    return (
        stretches.groupBy(*_TABLE_KEY)
        .agg(
            F.expr("max(section_name) AS section_name"),
            F.expr("sum(n_records) AS n_records"),
            F.expr(
                "min_by(first_record, block) FILTER (WHERE n_records > 0) AS first_record"
            ),
            F.expr("max(widest) AS widest"),
            F.expr("bool_or(is_unclosed) AS is_unclosed"),
        )
        .join(dialects, "export_id")
        .withColumn("is_repeat", F.col("section_no") > first_of_its_name)
        .withColumn("first_fields", split_fields("first_record", F.col("dialect")))
        .withColumn("has_long_record", F.expr("widest > size(first_fields)"))
    )
