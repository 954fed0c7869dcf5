"""Builders for small synthetic test rows, files and tables."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starcube.model import (
    CODE_COLUMNS,
    DIMENSIONS,
    FACT_HEADERS,
    MEASURE_COLUMNS,
    RAW_FACTS_SCHEMA,
    RAW_MEMBERS_SCHEMA,
    STAR_SCHEMAS,
)

STORED_AT = datetime(2023, 10, 1, tzinfo=UTC)
RUN_AT = datetime(2025, 1, 1, tzinfo=UTC)
DEFAULT_CELL = dict(zip(CODE_COLUMNS, ("0000", "P05", "V00", "EST", "C0", "Y2022")))

SCHEMAS = {
    **{table: to_arrow_schema(schema) for table, schema in STAR_SCHEMAS.items()},
    "raw_facts": to_arrow_schema(RAW_FACTS_SCHEMA),
    "raw_members": to_arrow_schema(RAW_MEMBERS_SCHEMA),
    "export_files": pa.schema(
        {
            "export_id": pa.int64(),
            "issued_at": pa.timestamp("us", "UTC"),
            **dict.fromkeys(("field_sep", "metadata_text", "facts_text"), pa.string()),
        }
    ),
}


def day(offset: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=offset)


def fact_id(**codes: str) -> str:
    return hashlib.md5("|".join((DEFAULT_CELL | codes).values()).encode()).hexdigest()


def make_stored_fact(**overrides: object) -> dict:
    """Build a fact table row with the default cell's keys and null measures, unless overridden."""
    codes = {
        column: overrides.get(column, default)
        for column, default in DEFAULT_CELL.items()
    }
    measures = {
        name: Decimal(str(overrides[name]))
        for name in MEASURE_COLUMNS
        if overrides.get(name) is not None
    }
    return {
        "fact_id": fact_id(**codes),
        "ingested_at": STORED_AT,
        **overrides,
        **codes,
        **measures,
    }


def stored_member(
    key: str, title: str | None = None, description: str | None = None
) -> dict:
    return {
        "member_key": key,
        "title": title or f"Title {key}",
        "description": description,
        "ingested_at": STORED_AT,
    }


def make_raw_fact(
    row_id: int, delivery_id: int = 1, issued: float = 0, **overrides: str | None
) -> dict:
    """Build a ``raw_facts`` row. Overrides are keyed by warehouse column name."""
    fields = {
        header.lower(): (DEFAULT_CELL | overrides).get(column)
        for header, column in FACT_HEADERS.items()
    }
    return {
        "row_id": row_id,
        "delivery_id": delivery_id,
        "issued_at": day(issued),
        **fields,
    }


def make_raw_member(
    row_id: int,
    section: str | None,
    key: str | None,
    delivery_id: int = 1,
    issued: float = 0,
    **texts: str | None,
) -> dict:
    metadata = {"row_id": row_id, "delivery_id": delivery_id, "issued_at": day(issued)}
    return {
        **metadata,
        "section_name": section,
        "member_key": key,
        "title": "Title",
        "description": None,
        **texts,
    }


def make_default_members(delivery_id: int = 1) -> list[dict]:
    return [
        make_raw_member(
            1000 * delivery_id + index,
            dim.header,
            DEFAULT_CELL[dim.column],
            delivery_id,
        )
        for index, dim in enumerate(DIMENSIONS)
    ]


def make_facts_df(spark: SparkSession, *facts: Mapping[str, str | None]) -> DataFrame:
    """Build a DataFrame with the source file's headers from facts keyed by warehouse column name."""
    columns = {
        header: [(DEFAULT_CELL | fact).get(column) for fact in facts]
        for header, column in FACT_HEADERS.items()
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(FACT_HEADERS, pa.string())))
    )


def make_section_dfs(spark: SparkSession) -> dict[str, DataFrame]:
    """Build DataFrames for the six dimension sections, each containing the default cell's member."""
    query = "SELECT ? AS Key, 'Title' AS Title, NULL AS Description"
    return {
        dim.header: spark.sql(query, [DEFAULT_CELL[dim.column]]) for dim in DIMENSIONS
    }


def make_delivered_facts(
    spark: SparkSession, issued: float, period: str = "Y2022", **trips: int | None
) -> DataFrame:
    """Build facts to upsert, based on the default cell. ``trips`` maps each region key to its yearly trips."""
    facts = [
        make_stored_fact(
            region_key=region,
            period_key=period,
            trips_yearly=n_trips,
            ingested_at=RUN_AT,
        )
        for region, n_trips in trips.items()
    ]
    order_columns = {
        "issued_at": F.lit(day(issued)),
        "source_id": F.expr("0L"),
        "record_no": F.lit(0),
    }
    return spark.createDataFrame(
        pa.Table.from_pylist(facts, SCHEMAS["fact_mobility"])
    ).withColumns(order_columns)


def to_delimited_text(
    records: Iterable[Sequence[str | None]], separator: str = ";"
) -> str:
    """Serialize records as delimited text, quoting fields where needed."""

    def quote_field(field: str | None) -> str:
        needs_quotes = field and any(
            character in field for character in f'{separator}"\r\n'
        )
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field or ""

    return "".join(
        separator.join(map(quote_field, record)) + "\n" for record in records
    )


def facts_text(
    *facts: Mapping[str, str | None],
    separator: str = ";",
    headers: Iterable[str] = FACT_HEADERS,
) -> str:
    """Build the contents of a fact file. Values are keyed by warehouse column name, or by header for extra columns."""
    headers = list(headers)
    records = [
        [
            (DEFAULT_CELL | fact).get(FACT_HEADERS.get(header, header))
            for header in headers
        ]
        for fact in facts
    ]
    return to_delimited_text([headers, *records], separator)


def metadata_text(**sections: Sequence[Sequence[str | None]] | None) -> str:
    """Build metadata text listing the default cell's members. Pass a section to override it, or ``None`` to omit it."""
    members_by_section = {
        dim.header: [(DEFAULT_CELL[dim.column], "Title", None)] for dim in DIMENSIONS
    } | sections
    return "".join(
        f'"{name}"\n' + to_delimited_text([("Key", "Title", "Description"), *members])
        for name, members in members_by_section.items()
        if members is not None
    )


def make_export(
    export_id: int,
    metadata: str | None,
    facts: str | None,
    issued: float = 0,
    sep: str | None = None,
) -> dict:
    return dict(
        zip(
            SCHEMAS["export_files"].names,
            (export_id, day(issued), sep, metadata, facts),
        )
    )


def write_export(
    export_dir: Path,
    export_id: int,
    metadata: str,
    facts: str,
    issued: float | None = None,
    separator: str | None = None,
) -> str:
    """Write an export's metadata and fact files, followed by its manifest if ``issued`` is set."""
    export_dir.mkdir(exist_ok=True)
    (export_dir / f"{export_id}.metadata.csv").write_bytes(metadata.encode())
    (export_dir / f"{export_id}.facts.csv").write_bytes(facts.encode())
    if issued is not None:
        manifest = {
            "export_id": export_id,
            "issued_at": day(issued).isoformat(),
            "field_sep": separator,
        }
        (export_dir / f"{export_id}.manifest.json").write_text(json.dumps(manifest))
    return str(export_dir)


def append_rows(data_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), table_dir / filename
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all ten tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)
