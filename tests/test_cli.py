"""End-to-end CLI tests, from argument parsing to exit code."""

import pytest

from starcube import cli
from starcube.sinks.warehouse import Warehouse
from tests.builders import (
    RUN_AT,
    make_export,
    facts_text,
    metadata_text,
    make_stored_fact,
    write_export,
    write_tables,
)
from tests.comparison import collect_sorted

METADATA = metadata_text(TravelMotives=[("0000", "Shopping", None)])


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, *args):
        return cli.main(
            [command, "--target", str(tmp_path / "warehouse"), *map(str, args)]
        )

    return run_command


def test_load_report_and_sql_commands_on_a_single_export(spark, tmp_path, run, capsys):
    write_export(
        tmp_path, 1, METADATA, facts_text({"trips_yearly": " 42"}, separator=",")
    )
    files = [tmp_path / "1.metadata.csv", tmp_path / "1.facts.csv"]
    assert (
        run(
            "load",
            "--files",
            *files,
            "--separator",
            ",",
            "--run-time",
            "2025-01-01T00:00:00",
        )
        == 0
    )
    assert collect_sorted(
        Warehouse(spark, str(tmp_path / "warehouse")).facts.read(), "ingested_at"
    ) == [(RUN_AT,)]

    assert run("report", "--only", "q1", "--output", tmp_path / "out") == 0
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out/q1.parquet"))) == [
        ("Title", "Title", 42)
    ]

    (tmp_path / "mine.sql").write_text(
        """
        -- Trips by motive.
        SELECT m.title, SUM(f.trips_yearly) FROM travel.fact_mobility f
        JOIN dim_travel_motives m ON f.travel_motive_key = m.key WHERE m.title ILIKE '%shop%' GROUP BY m.title;"""
    )
    assert (
        run(
            "sql", "--namespace", "travel", "--key-column", "key", tmp_path / "mine.sql"
        )
        == 0
    )
    assert "|Shopping|42.00" in capsys.readouterr().out


def test_exit_code_reflects_rejected_exports(spark, tmp_path, run):
    archived_exports = [
        make_export(1, METADATA, facts_text({})),
        make_export(2, METADATA, "Periods\nY2022"),
    ]
    folder = str(tmp_path / "unpacked")
    assert (
        cli.main(
            [
                "unpack",
                "--data",
                write_tables(tmp_path, export_files=archived_exports),
                "--into",
                folder,
            ]
        )
        == 0
    )

    assert run("load", "--input", folder, "--strict") == cli.EXIT_FAILED
    assert not list(tmp_path.glob("warehouse/**/*.parquet"))
    assert (
        run("load", "--input", folder, "--verdicts", tmp_path / "verdicts")
        == cli.EXIT_SOME_REJECTED
    )
    validation_results = collect_sorted(
        spark.read.parquet(str(tmp_path / "verdicts")), "delivery_id", "reasons"
    )
    assert validation_results == [(1, []), (2, ["fact_mobility: missing_columns"])]


def test_watch_loads_folder_and_supersedes_only_change_sets(
    spark, tmp_path, run, capsys
):
    assert (
        run(
            "watch",
            "--input",
            write_export(tmp_path / "exports", 1, METADATA, facts_text({}), issued=0),
        )
        == 0
    )
    assert Warehouse(spark, str(tmp_path / "warehouse")).facts.read().count() == 1
    assert run("superseded") == 0
    assert [line.split("-")[-1] for line in capsys.readouterr().out.splitlines()] == [
        "changes",
        "changes",
    ]


def test_load_fails_on_missing_input_folder(tmp_path, run):
    assert run("load", "--input", tmp_path / "missing") == cli.EXIT_FAILED


def test_runs_job_by_name(spark, data_folders, capsys):
    assert cli.main(["job", "rare_motives", "--data", data_folders["sample"]]) == 0
    assert "travel_reason" in capsys.readouterr().out


def test_all_rejections_are_logged_in_strict_mode_and_stored_otherwise(
    spark, tmp_path, run, caplog
):
    for export_id in range(25):
        folder = write_export(
            tmp_path / "exports", export_id, METADATA, facts_text({"region_key": "X"})
        )
    assert run("load", "--input", folder, "--strict") == cli.EXIT_FAILED
    assert all(
        f"delivery {n} failed at facts (dim_regions: unknown_codes)" in caplog.messages
        for n in range(25)
    )
    assert run("load", "--input", folder) == cli.EXIT_FAILED
    rejections_df = Warehouse(spark, str(tmp_path / "warehouse")).rejections.read()
    assert collect_sorted(rejections_df) == [
        (n, "facts", ["dim_regions: unknown_codes"]) for n in range(25)
    ]


def test_sql_reads_base_tables_without_writing_to_a_new_target(tmp_path, run, capsys):
    base_folder = write_tables(
        tmp_path / "base",
        fact_mobility=[make_stored_fact(), make_stored_fact(region_key="A")],
    )
    (tmp_path / "size.sql").write_text(
        "SELECT concat(count(*), ' facts') FROM fact_mobility"
    )
    assert run("sql", "--base", base_folder, tmp_path / "size.sql") == 0
    assert (
        "|2 facts" in capsys.readouterr().out and not (tmp_path / "warehouse").exists()
    )
