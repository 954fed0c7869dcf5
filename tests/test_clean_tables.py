"""Tests for the validation of already cleaned tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starcube.etl.clean_tables import check_star, load_clean_tables
from starcube.etl.validation import ValidationError
from starcube.model import DIMENSIONS, FACT_TABLE
from starcube.sinks.warehouse import Warehouse
from starcube.sources.tables import StarSchema, read_star
from tests.builders import (
    DEFAULT_CELL,
    make_delivered_facts,
    make_stored_fact,
    stored_member,
    write_tables,
)
from tests.comparison import collect_sorted

INVALID_VALUES = {
    "trips_yearly": "'7'",
    "fact_id": "string(NULL)",
    "region_key": "string(NULL)",
    "ingested_at": "timestamp(NULL)",
}


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    members = {
        dimension.table: [stored_member(DEFAULT_CELL[dimension.column])]
        for dimension in DIMENSIONS
    }
    return read_star(
        spark,
        write_tables(
            tmp_path_factory.mktemp("clean"),
            **members,
            fact_mobility=[make_stored_fact()],
        ),
    )


def override_tables(star, **overrides):
    return StarSchema(
        lambda name: overrides[name] if name in overrides else star.table(name)
    )


def test_validation_reports_all_errors_dimensions_first_and_writes_nothing(
    spark, tmp_path, star
):
    facts_df = star.facts.withColumns(
        {column: F.expr(value) for column, value in INVALID_VALUES.items()}
    )
    margins_df = (
        star.table("dim_margins").union(star.table("dim_margins")).drop("title")
    )
    with pytest.raises(ValidationError) as exc_info:
        load_clean_tables(
            override_tables(star, fact_mobility=facts_df, dim_margins=margins_df),
            Warehouse(spark, str(tmp_path)),
        )
    reported_columns = [line.split(":")[0] for line in str(exc_info.value).splitlines()]
    assert reported_columns == [
        "dim_margins.member_key",
        "dim_margins.title",
        *sorted(f"{FACT_TABLE}.{c}" for c in INVALID_VALUES),
    ]
    assert not list(tmp_path.iterdir())


def test_validation_accepts_doubles_extra_columns_and_empty_tables(
    spark, tmp_path, star, data_folders
):
    warehouse = Warehouse(spark, str(tmp_path))
    facts_df = star.facts.withColumns(
        {
            "trips_daily": F.lit(1.005),
            "time_daily": F.lit(float("nan")),
            "extra": F.lit(1),
        }
    )
    load_clean_tables(override_tables(star, fact_mobility=facts_df), warehouse)
    assert collect_sorted(warehouse.facts.read(), "trips_daily", "time_daily") == [
        (Decimal("1.01"), None)
    ]
    assert (
        collect_sorted(check_star(read_star(spark, data_folders["empty"])), "passed")
        == [(True,)] * 38
    )


@pytest.mark.parametrize(
    ("column", "value"), [*INVALID_VALUES.items(), ("trips_daily", "1e12")]
)
def test_upsert_rejects_invalid_facts_without_prior_validation(
    spark, tmp_path, column, value
):
    with pytest.raises(Exception, match=f"in fact_mobility, (a )?{column} "):
        Warehouse(spark, str(tmp_path)).upsert_facts(
            make_delivered_facts(spark, 0, A=1).withColumn(column, F.expr(value))
        )
    assert not list(tmp_path.glob("**/_SUCCESS"))
