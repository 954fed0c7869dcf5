"""Test historical reporting and warehouse correction jobs against hand-calculated results."""

import logging
from datetime import UTC, datetime

import pytest

from starcube.etl import validation
from starcube.etl.deliveries import from_exports
from starcube.etl.recoding import Recoding
from starcube.etl.retraction import retract
from starcube.etl.totals import TripTotals
from starcube.model import DIMENSIONS, MODE
from starcube.plans import loads, models, reports
from starcube.plans.inputs import (
    read_delivered_exports,
    read_landed_deliveries,
    read_valid_landed_facts,
)
from starcube.sinks.warehouse import Warehouse
from starcube.sources.tables import read_star
from tests.builders import (
    DEFAULT_CELL,
    RUN_AT,
    STORED_AT,
    day,
    make_export,
    facts_text,
    make_default_members,
    metadata_text,
    make_raw_fact,
    make_stored_fact,
    stored_member,
    write_tables,
)
from tests.comparison import collect_sorted


def test_reports_as_of_validates_and_replays_landed_deliveries_and_exports(
    spark, tmp_path
):
    def make_shopping_export(export_id, trips, issued):
        metadata = metadata_text(
            TravelMotives=[("0000", "Shopping", None)],
            Periods=[("Y2021", "2021", None)],
        )
        return make_export(
            export_id,
            metadata,
            facts_text({"period_key": "Y2021", "trips_yearly": trips}),
            issued,
        )

    data_dir = write_tables(
        tmp_path,
        **{
            dimension.table: [stored_member(DEFAULT_CELL[dimension.column])]
            for dimension in DIMENSIONS
        },
        fact_mobility=[make_stored_fact(period_key="Y2020", trips_yearly=1)],
        raw_members=make_default_members(1),
        raw_facts=[
            make_raw_fact(1, 1, trips_yearly="20"),
            make_raw_fact(2, delivery_id=2, issued=1, trips_yearly="9999"),
        ],
        export_files=[
            make_shopping_export(1, "300", issued=2),
            make_shopping_export(2, "7777", issued=40),
        ],
    )
    assert collect_sorted(
        loads.reports_as_of(spark, data_dir).where("report = 'q1'"), "amount"
    ) == [(321,)]
    with pytest.raises(ValueError, match="written after"):
        loads.reports_as_of(spark, data_dir, datetime(1990, 1, 1, tzinfo=UTC))


def test_reports_as_of_validates_started_deliveries_in_full_and_skips_later_ones(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "starcube")
    raw_facts = [
        make_raw_fact(1, 1),
        make_raw_fact(2, 2),
        make_raw_fact(3, 2, 40, region_key="unlisted"),
        make_raw_fact(4, 3, 50),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_members=make_default_members(1) + make_default_members(2),
        raw_facts=raw_facts,
    )
    loads.reports_as_of(spark, data_dir)
    assert "1 deliveries passed and 1 were rejected" in caplog.messages


def test_revision_analysis_counts_reverted_value_twice_and_ignores_duplicates_within_delivery(
    spark, tmp_path
):
    raw_facts = [
        make_raw_fact(1, 1, 1, trips_yearly="99"),
        make_raw_fact(2, 1, 1, trips_yearly="14"),
    ]
    raw_facts.append(make_raw_fact(3, delivery_id=2, issued=2, trips_yearly="10"))
    raw_facts += [
        make_raw_fact(n, 1, 1, region_key="once", trips_yearly=str(n)) for n in (4, 5)
    ]
    data_dir = write_tables(
        tmp_path, fact_mobility=[make_stored_fact(trips_yearly=10)], raw_facts=raw_facts
    )
    revisions_df = loads.revision_analysis(spark, data_dir).where(
        "measure = 'trips_yearly'"
    )
    assert collect_sorted(revisions_df) == [
        ("Y2022", "trips_yearly", 2, 2, 0, 0, 0.0, 4.0)
    ]


def test_retraction_restores_and_deletes_cells_idempotently(spark, tmp_path):
    raw_facts = [
        make_raw_fact(n, 1, 0, region_key=region, trips_yearly="2")
        for n, region in enumerate(["earlier", "good"])
    ]
    raw_facts += [
        make_raw_fact(5 + n, 2, 1, region_key=region, trips_yearly="9")
        for n, region in enumerate(["earlier", "C0"])
    ]
    raw_facts.append(make_raw_fact(9, 2, 1, period_key="Y1999", trips_yearly="9"))
    data_dir = write_tables(
        tmp_path, fact_mobility=[make_stored_fact(trips_yearly=1)], raw_facts=raw_facts
    )
    loads.upsert_facts(spark, data_dir, str(tmp_path / "warehouse"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    retracted_ids_df = spark.sql("SELECT 2L AS delivery_id")
    totals = TripTotals(warehouse.facts, str(tmp_path / "totals"), ["period_key"])
    totals.refresh()

    for run_at, expected_actions in (
        (day(400), [("deleted", None), ("restored", None), ("restored", 0)]),
        (day(500), []),
    ):
        actions_df = retract(
            warehouse,
            retracted_ids_df,
            read_valid_landed_facts(spark, data_dir),
            read_star(spark, data_dir).facts,
            run_at,
        )
        assert collect_sorted(actions_df, "action", "source_row_id") == expected_actions
        stored_facts = collect_sorted(
            warehouse.facts.read(), "region_key", "trips_yearly", "ingested_at"
        )
        assert stored_facts == [
            ("C0", 1, day(400)),
            ("earlier", 2, day(400)),
            ("good", 2, RUN_AT),
        ]
    totals.refresh()
    assert collect_sorted(totals.read()) == [("Y2022", 3, 5)]


def test_retraction_deduplicates_cells_and_skips_rows_with_missing_keys(
    spark, tmp_path
):
    retracted_facts = [
        make_raw_fact(2, 2, 1, trips_yearly="9"),
        make_raw_fact(3, 2, 1, region_key="new"),
    ]
    retracted_facts += [
        make_raw_fact(4, 2, 1, region_key=None),
        make_raw_fact(5, 2, 1, region_key=""),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_members=make_default_members(),
        raw_facts=[make_raw_fact(1), *retracted_facts] * 2,
    )
    actions = collect_sorted(
        loads.delivery_retraction(spark, data_dir),
        "action",
        "source_row_id",
        "trips_yearly",
    )
    assert actions == [("deleted", None, None), ("restored", 1, None)]


@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_rejections_do_not_depend_on_row_counts(spark, data_folders, folder):
    data_dir = data_folders[folder]
    for deliveries in (
        read_landed_deliveries(spark, data_dir),
        from_exports(read_delivered_exports(spark, data_dir)),
    ):
        validation_df = validation.verdicts(deliveries)
        assert collect_sorted(
            validation.find_rejected_deliveries(deliveries)
        ) == collect_sorted(validation.rejections(validation_df))


def test_recode_retry_after_partial_failure_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    trips_by_mode = {"V11": 1, "V12": 2, "V20": 4}
    data_dir = write_tables(
        tmp_path,
        fact_mobility=[
            make_stored_fact(travel_mode_key=mode, trips_yearly=trips)
            for mode, trips in trips_by_mode.items()
        ],
        dim_travel_modes=list(map(stored_member, trips_by_mode)),
        dim_travel_motives=[stored_member("0310"), stored_member("0320")],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Warehouse, "remove_members")
        loads.dimension_recode(spark, data_dir, warehouse_dir)
    loads.dimension_recode(spark, data_dir, warehouse_dir, day(500))

    star = Warehouse(spark, warehouse_dir).star()
    facts = collect_sorted(star.facts, "travel_mode_key", "trips_yearly", "ingested_at")
    assert facts == [("V10", 3, RUN_AT), ("V20", 4, STORED_AT)]
    assert collect_sorted(star.members, "member_key", "title") == [
        ("0310", "Title 0310"),
        ("V10", "Car"),
        ("V20", "Title V20"),
    ]
    with pytest.raises(ValueError, match="gives out"):
        Recoding(MODE, {"A": "B", "B": "C"})


@pytest.fixture
def two_exports(tmp_path):
    valid_export = make_export(
        1, metadata_text(), facts_text({"trips_yearly": "1"}, {"trips_yearly": "2"})
    )
    return write_tables(
        tmp_path,
        export_files=[valid_export, make_export(2, metadata_text(), None)],
        raw_facts=[make_raw_fact(1)] * 3,
    )


def test_load_writes_tables_and_logs_submitted_row_counts(
    spark, tmp_path, two_exports, caplog
):
    caplog.set_level(logging.INFO, "starcube")
    loads.etl_run(spark, two_exports, str(tmp_path / "warehouse"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert collect_sorted(warehouse.facts.read(), "trips_yearly", "ingested_at") == [
        (2, RUN_AT)
    ]
    assert collect_sorted(warehouse.members.read(), "member_key") == sorted(
        (code,) for code in DEFAULT_CELL.values()
    )
    assert collect_sorted(warehouse.rejections.read()) == [
        (2, "layout", ["fact_mobility: absent"])
    ]
    assert {"dim_regions: 1 rows submitted", "fact_mobility: 2 rows submitted"} <= set(
        caplog.messages
    )
    loads.upsert_facts(spark, two_exports)
    assert caplog.messages[-1] == "fact_mobility: 3 rows submitted"


def test_imputation_logs_mean_absolute_error_on_held_out_cells(
    spark, data_folders, caplog
):
    caplog.set_level(logging.INFO, "starcube")
    n_held_out = (
        models.impute_missing_trips(spark, data_folders["awkward"])
        .where("row_role = 'held_out'")
        .count()
    )
    assert f"mean absolute error on {n_held_out} held-out cells" in caplog.text


def test_education_report_is_sorted_by_year(spark, data_folders):
    years = [
        row.year
        for row in reports.education_avg_trips(spark, data_folders["sample"]).collect()
    ]
    assert len(years) > 3 and years == sorted(years)
