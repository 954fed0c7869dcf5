"""The mobility star schema: dimensions, measures, special members and table schemas.

A *cell* is one combination of six *codes*, one per dimension, and has six *measures*.
A *segment* is a pair of population and region.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Dimension:
    """A cube dimension. ``header`` names both its metadata section and its column in a fact file."""

    header: str
    table: str
    column: str


@dataclass(frozen=True)
class Measure:
    """A fact table measure, stored as a decimal with the given ``precision`` and a scale of 2."""

    header: str
    column: str
    precision: int
    unit: str
    time_basis: str

    @property
    def stored_type(self) -> DecimalType:
        return DecimalType(self.precision, 2)


# Source headers and their warehouse names, listed in the order in which fact_id hashes the codes.
MOTIVE = Dimension("TravelMotives", "dim_travel_motives", "travel_motive_key")
POPULATION = Dimension("Population", "dim_population", "population_key")
MODE = Dimension("TravelModes", "dim_travel_modes", "travel_mode_key")
MARGIN = Dimension("Margins", "dim_margins", "margin_key")
REGION = Dimension("RegionCharacteristics", "dim_regions", "region_key")
PERIOD = Dimension("Periods", "dim_periods", "period_key")
DIMENSIONS = (MOTIVE, POPULATION, MODE, MARGIN, REGION, PERIOD)

MEASURES = (
    Measure("Trips_1", "trips_daily", 10, "trips", "day"),
    Measure("DistanceTravelled_2", "distance_daily", 10, "km", "day"),
    Measure("TimeTravelled_3", "time_daily", 10, "minutes", "day"),
    Measure("Trips_4", "trips_yearly", 12, "trips", "year"),
    Measure("DistanceTravelled_5", "distance_yearly", 12, "km", "year"),
    Measure("TimeTravelled_6", "time_yearly", 10, "hours", "year"),
)

FACT_TABLE = "fact_mobility"
DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
DIMENSION_HEADERS = tuple(dimension.header for dimension in DIMENSIONS)
STAR_TABLES = (*DIMENSION_TABLES, FACT_TABLE)
CODE_COLUMNS = tuple(dimension.column for dimension in DIMENSIONS)
MEASURE_COLUMNS = tuple(measure.column for measure in MEASURES)
SEGMENT_COLUMNS = (POPULATION.column, REGION.column)

# Source-to-warehouse name mappings for the standard columns of a fact file and of a dimension section.
FACT_HEADERS = {field.header: field.column for field in (*DIMENSIONS, *MEASURES)}
MEMBER_HEADERS = {"Key": "member_key", "Title": "title", "Description": "description"}

# Later records overwrite earlier ones. source_id is the row_id of a landing table row or the export_id of a file.
LOAD_ORDER = ("issued_at", "source_id", "record_no")

FACT_ID_LENGTH = 32
MAX_KEY_LENGTH = 20
MAX_TITLE_LENGTH = 255


@dataclass(frozen=True)
class CodeBook:
    """Codes of dimension members with a special meaning. Override them to analyse another publisher's cube."""

    all_motives: str = "0000"
    all_modes: str = "V00"
    whole_population: str = "P05"
    estimate: str = "EST"
    lower_bound: str = "LO95"
    upper_bound: str = "HI95"
    country: str = "C0"
    urbanisation_classes: tuple[str, ...] = ("U1", "U2", "U3", "U4", "U5")
    year_pattern: str = r"\AY([0-9]{4})\z"


def code_columns_except(*dimensions: Dimension) -> list[str]:
    """Return the code columns in table order, excluding those of the given dimensions."""
    return [dimension.column for dimension in DIMENSIONS if dimension not in dimensions]


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MEMBER_TEXT_FIELDS = dict.fromkeys(MEMBER_HEADERS.values(), StringType())
_LANDING_FIELDS = {
    "row_id": LongType(),
    "delivery_id": LongType(),
    "issued_at": TimestampType(),
}

DIMENSION_SCHEMA = build_schema(**_MEMBER_TEXT_FIELDS, ingested_at=TimestampType())
MEMBERS_SCHEMA = build_schema(
    table_name=StringType(), **_MEMBER_TEXT_FIELDS, ingested_at=TimestampType()
)
FACT_SCHEMA = build_schema(
    fact_id=StringType(),
    **dict.fromkeys(CODE_COLUMNS, StringType()),
    **{measure.column: measure.stored_type for measure in MEASURES},
    ingested_at=TimestampType(),
)
STAR_SCHEMAS = {
    **dict.fromkeys(DIMENSION_TABLES, DIMENSION_SCHEMA),
    FACT_TABLE: FACT_SCHEMA,
}

RAW_FACTS_SCHEMA = build_schema(
    **_LANDING_FIELDS, **{header.lower(): StringType() for header in FACT_HEADERS}
)
RAW_MEMBERS_SCHEMA = build_schema(
    **_LANDING_FIELDS, section_name=StringType(), **_MEMBER_TEXT_FIELDS
)
