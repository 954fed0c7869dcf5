"""Read a delimited file as a DataFrame, or a sectioned file as one DataFrame per section.

These readers preserve the source columns, which suits exploration and ad hoc loads of a single delivery.
Use ``exports`` to read many files with different schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.functions.delimited import field_text
from starcube.scratch import materialize
from starcube.sources.delimited_tables import (
    parse_tables,
    select_records,
    select_tables,
)
from starcube.sources.exports import ExportFormat, read_single_file


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ";",
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a delimited file with a header, or a folder of files with the same schema. Raises if the path is missing.

    Columns are strings unless ``infer_types`` is set, which takes a second pass and would turn the code ``007`` into 7.
    ``multi_line`` allows line breaks in quoted fields, but each file is then read by a single task.
    """
    return spark.read.csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        inferSchema=infer_types,
        multiLine=multi_line,
    )


def read_sections(
    spark: SparkSession, path: str, separator: str = ";", charset: str = "utf-8"
) -> tuple[dict[str, DataFrame], list[str]]:
    """Return valid sections by name, with string columns from their headers, and the names of malformed sections."""
    file = read_single_file(
        spark, path, ExportFormat(metadata_separator=separator, charset=charset)
    )
    export = spark.sql(
        "SELECT 0L AS export_id, current_timestamp() AS issued_at, ? AS separator",
        [separator],
    )
    parsed = materialize(parse_tables(file, export, sectioned=True), "sections")

    sections = list(
        select_tables(parsed)
        .where("status <> 'repeat'")
        .orderBy("section_no")
        .toLocalIterator()
    )
    tables = {
        section.section_name: _apply_header(
            parsed.where(F.col("section_no") == section.section_no), section.header
        )
        for section in sections
        if section.status == "ok"
    }
    return tables, [
        section.section_name for section in sections if section.status == "broken"
    ]


def _apply_header(section: DataFrame, header: list[str | None]) -> DataFrame:
    """Select fields as named columns, keeping the first of any duplicate names and dropping unnamed columns."""
    index_by_name = {name: header.index(name) for name in header if name}
    columns = (
        F.expr(field_text(f"get(fields, {index})")).alias(name)
        for name, index in index_by_name.items()
    )
    return select_records(section).select(*columns)
