"""Tests for the individual cleaning steps for dimension members and facts."""

from datetime import datetime
from decimal import Decimal

from starcube.etl import cleaning
from starcube.model import FACT_HEADERS, FACT_SCHEMA, MEASURE_COLUMNS
from tests.builders import RUN_AT, make_facts_df, fact_id
from tests.comparison import collect_sorted


def test_clean_dimension_renames_columns_trims_values_and_adds_timestamp(spark):
    members_df = spark.createDataFrame(
        [(" P1\t", "  Two  words ", "", " "), ("NA", "None", " nan\n", "nan")],
        "Key string, Title string, Description string, `Extra.note` string",
    )
    cleaned_df = cleaning.clean_dimension(members_df, RUN_AT)
    assert cleaned_df.columns == [
        "member_key",
        "title",
        "description",
        "Extra.note",
        "ingested_at",
    ]
    assert collect_sorted(cleaned_df) == [
        ("NA", None, None, "nan", RUN_AT),
        ("P1", "Two  words", None, None, RUN_AT),
    ]


def test_clean_dimension_accepts_numeric_values_and_missing_columns(spark):
    members_df = spark.sql("SELECT 7 AS Key, 2022 AS Title")
    assert collect_sorted(
        cleaning.clean_dimension(members_df, datetime(2025, 1, 1))
    ) == [("7", "2022", RUN_AT)]


def test_clean_dimension_converts_numeric_nan_to_null(spark):
    members_df = spark.sql(
        "SELECT 'A' AS Key, 'NaN' AS Title, double('nan') AS Description"
    )
    assert collect_sorted(cleaning.clean_dimension(members_df, RUN_AT)) == [
        ("A", "NaN", None, RUN_AT)
    ]


def test_routes_only_known_dimension_sections(spark):
    members_df = spark.sql(
        "VALUES ('Periods'), ('periods'), ('TableInfos'), (NULL) AS members(section_name)"
    )
    assert collect_sorted(cleaning.route_sections(members_df)) == [
        ("Periods", "dim_periods")
    ]


def test_cleaned_facts_match_fact_schema_column_order(spark):
    facts_df = make_facts_df(spark, {}).selectExpr("1 AS ID", *reversed(FACT_HEADERS))
    assert (
        cleaning.stamp(cleaning.clean_facts(facts_df), RUN_AT).columns
        == FACT_SCHEMA.names
    )


def test_fact_id_depends_on_dimension_keys_but_not_padding_or_measures(spark):
    facts_df = make_facts_df(
        spark,
        {},
        {"region_key": "\u00a0C0  ", "trips_daily": "9"},
        {"period_key": "Y2023"},
    )
    ids = [row.fact_id for row in cleaning.clean_facts(facts_df).collect()]
    assert ids == [fact_id(), fact_id(), fact_id(period_key="Y2023")]


def test_clean_facts_accepts_typed_columns_and_missing_measures(spark):
    keys_df = make_facts_df(spark, {}).drop(*list(FACT_HEADERS)[6:], "Periods")
    measure_exprs = [
        "double('nan') AS Trips_1",
        "38 AS Trips_4",
        "1e9 AS TimeTravelled_6",
    ]
    cleaned_df = cleaning.clean_facts(
        keys_df.selectExpr("*", "2023 AS Periods", *measure_exprs)
    )
    assert collect_sorted(cleaned_df, *cleaned_df.columns[6:]) == [
        ("2023", None, 38.0, 1e9)
    ]


def test_valid_facts_are_rounded_to_fact_schema_types(spark):
    measures = dict(
        zip(MEASURE_COLUMNS, ["1.005", " -2.675", ".", "99999999.995", "1e3", None])
    )
    invalid_rows = [
        {"region_key": " "},
        {"region_key": None},
        {"region_key": "R" * 21},
        {"trips_daily": "99999999.995"},
    ]
    valid_df = cleaning.prepare_valid_facts(
        cleaning.strip_facts(make_facts_df(spark, measures, *invalid_rows))
    )
    assert collect_sorted(valid_df, *MEASURE_COLUMNS) == [
        (Decimal("1.01"), Decimal("-2.68"), None, 100_000_000, 1_000, None)
    ]
    assert [valid_df.schema[name].dataType for name in MEASURE_COLUMNS] == [
        FACT_SCHEMA[name].dataType for name in MEASURE_COLUMNS
    ]
