"""Tests for pre-load validation."""

import pytest
from pyspark.sql import functions as F

from starcube.etl import loading, validation
from starcube.etl.deliveries import from_frames
from starcube.model import (
    CODE_COLUMNS,
    DIMENSION_TABLES,
    MEASURE_COLUMNS,
    RAW_FACTS_SCHEMA,
)
from starcube.operators.constraints import SchemaError, require_schema
from starcube.plans.inputs import read_landed_deliveries
from starcube.sinks.warehouse import Warehouse
from tests.builders import (
    RUN_AT,
    day,
    make_facts_df,
    make_default_members,
    make_raw_fact,
    make_raw_member,
    make_section_dfs,
    write_tables,
)
from tests.comparison import collect_sorted

# Each case is (values of a Margins member or fact added to a valid delivery, expected verdict, expected reasons).
MEMBER_CASES = [
    ({"key": "X", "description": None}, "passed", []),
    ({"key": "est"}, "passed", []),
    ({"key": " EST "}, "dimensions", ["dim_margins: repeated_keys"]),
    ({"key": "nan"}, "dimensions", ["dim_margins: null_keys"]),
    ({"key": "X", "title": None}, "dimensions", ["dim_margins: null_titles"]),
    ({"key": "K" * 21}, "storage", ["dim_margins: long_keys"]),
    ({"key": "X", "title": "T" * 256}, "storage", ["dim_margins: long_titles"]),
]
FACT_CASES = [
    ({}, "passed", []),
    *(({measure: "."}, "passed", []) for measure in MEASURE_COLUMNS),
    *(
        ({measure: "1e10"}, "storage", ["fact_mobility: oversize_figures"])
        for measure in MEASURE_COLUMNS
    ),
    *(
        ({code: "X"}, "facts", [f"{table}: unknown_codes"])
        for code, table in zip(CODE_COLUMNS, DIMENSION_TABLES)
    ),
    *(
        ({code: None}, "facts", [f"{table}: null_codes"])
        for code, table in zip(CODE_COLUMNS, DIMENSION_TABLES)
    ),
]


def test_invalid_record_fails_only_its_own_delivery(spark, tmp_path):
    cases = [*MEMBER_CASES, *FACT_CASES]
    members, facts = [], []
    for delivery_id, (values, _, _) in enumerate(cases):
        members += make_default_members(delivery_id)
        facts.append(make_raw_fact(2 * delivery_id, delivery_id))
        if "key" in values:
            members.append(
                make_raw_member(
                    -1 - delivery_id, "Margins", delivery_id=delivery_id, **values
                )
            )
        else:
            facts.append(make_raw_fact(2 * delivery_id + 1, delivery_id, **values))
    deliveries = read_landed_deliveries(
        spark, write_tables(tmp_path, raw_members=members * 2, raw_facts=facts * 2)
    )
    verdicts = collect_sorted(
        validation.verdicts(deliveries), "delivery_id", "verdict", "reasons"
    )
    assert verdicts == [
        (delivery_id, verdict, reasons)
        for delivery_id, (_, verdict, reasons) in enumerate(cases)
    ]


def test_require_schema_checks_names_and_types_but_allows_extra_columns(spark):
    facts = spark.createDataFrame([], RAW_FACTS_SCHEMA)
    require_schema(facts.withColumn("extra", F.lit(1)), RAW_FACTS_SCHEMA, "raw_facts")
    with pytest.raises(SchemaError, match="raw_facts lacks periods"):
        require_schema(facts.drop("periods"), RAW_FACTS_SCHEMA, "raw_facts")
    with pytest.raises(SchemaError, match="row_id is int, not bigint"):
        require_schema(
            facts.withColumn("row_id", F.lit(1)), RAW_FACTS_SCHEMA, "raw_facts"
        )


def test_from_frames_requires_all_sections_and_columns(spark):
    sections = make_section_dfs(spark)
    facts = make_facts_df(spark, {})
    with pytest.raises(SchemaError, match="missing sections: TravelMotives"):
        from_frames(dict(list(sections.items())[1:]), facts, day(0))
    with pytest.raises(SchemaError, match="Periods lacks Title"):
        from_frames(
            sections | {"Periods": sections["Periods"].drop("Title")}, facts, day(0)
        )
    with pytest.raises(SchemaError, match="fact_mobility lacks Trips_1"):
        from_frames(sections, facts.drop("Trips_1"), day(0))


def test_strict_load_raises_before_writing(spark, tmp_path):
    delivery = from_frames(
        make_section_dfs(spark), make_facts_df(spark, {}, {"region_key": "X"}), day(0)
    )
    with pytest.raises(validation.ValidationError, match="dim_regions: unknown_codes"):
        loading.load(delivery, Warehouse(spark, str(tmp_path)), RUN_AT, strict=True)
    assert list(tmp_path.iterdir()) == []


def test_load_counts_input_rows_and_keeps_last_duplicate(spark, tmp_path):
    sections = make_section_dfs(spark) | {"Unknown": spark.range(3)}
    facts = make_facts_df(spark, *({"trips_yearly": str(trips)} for trips in range(20)))
    warehouse = Warehouse(spark, str(tmp_path))
    batch = loading.load(
        from_frames(sections, facts, day(0)), warehouse, RUN_AT, strict=True
    )
    assert (batch.dimension_rows, batch.fact_rows) == (6, 20)
    assert collect_sorted(warehouse.facts.read(), "trips_yearly", "ingested_at") == [
        (19, RUN_AT)
    ]
