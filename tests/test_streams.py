"""Tests that streaming results match the batch reference queries regardless of arrival order or restarts."""

import shutil
from pathlib import Path

import pytest

from starcube.cli import get_jobs
from starcube.sinks.catalog import generate_namespace_name
from starcube.sinks.warehouse import Warehouse
from starcube.sources.archive import read_archive, unpack_archive
from starcube.sources.exports import read_manifest_exports
from starcube.sources.tables import read_star
from starcube.streaming.quality import StreamingForeignKeyValidator
from starcube.streaming.runner import (
    StreamOptions,
    for_each_batch,
    stream_manifests,
    stream_raw_facts,
    stream_raw_members,
)
from starcube.streaming.upserts import (
    upsert_fact_stream,
    upsert_member_stream,
    watch_export_folder,
)
from tests.awkward_data import build_edge_case_tables
from tests.builders import (
    facts_text,
    append_rows,
    make_default_members,
    metadata_text,
    make_raw_fact,
    make_stored_fact,
    write_export,
    write_tables,
)
from tests.comparison import REFERENCE_QUERIES, assert_matches_sql, collect_sorted
from tests.parallel import run_concurrently


def copy_without_last_commit(source: Path, destination: Path) -> str:
    """Copy a stream's directory without its last commit, simulating a crash after the write to force a batch replay."""
    last_batch_id = max(
        int(commit.name) for commit in source.glob("checkpoints/*/commits/[0-9]*")
    )
    excluded = [str(last_batch_id), f".{last_batch_id}.crc"]
    shutil.copytree(
        source,
        destination,
        ignore=lambda folder, _: excluded if folder.endswith("commits") else [],
    )
    return str(destination)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        tables = build_edge_case_tables()
        incoming = {
            table: tables.pop(table)
            for table in ("raw_facts", "raw_members", "export_files")
        }
        data_dir = write_tables(root / name / "data", **tables)
        target = root / name / "target"
        for half in (0, 1):
            if name == "stream_export_ingest":
                archive = write_tables(
                    root / name / f"archive{half}",
                    export_files=incoming["export_files"][half::2],
                )
                unpack_archive(read_archive(spark, archive), f"{data_dir}/exports")
            append_rows(data_dir, "raw_facts", incoming["raw_facts"][half::2])
            append_rows(data_dir, "raw_members", incoming["raw_members"][half::2])
            get_jobs()[name](spark, data_dir, str(target))
        return get_jobs()[name](
            spark, data_dir, copy_without_last_commit(target, root / name / "crashed")
        ).toArrow()

    yield from run_concurrently(request, run_job)


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_QUERIES if name.startswith("stream_")]
)
def test_stream_matches_batch_with_late_rows_duplicates_restarts_and_replay(
    results, data_folders, name
):
    assert_matches_sql(
        results[name,].result(), data_folders["awkward"], REFERENCE_QUERIES[name]
    )


def test_upserts_are_merged_at_configured_batch_interval(spark, tmp_path):
    for row_id, issued in enumerate([2, 5, 3]):
        append_rows(
            tmp_path,
            "raw_facts",
            [make_raw_fact(row_id, issued=issued, trips_yearly=str(issued))],
        )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    options = StreamOptions(
        str(tmp_path / "checkpoint"), files_per_batch=1, merge_every=2
    )
    upsert_fact_stream(
        stream_raw_facts(spark, str(tmp_path), options), warehouse, options
    ).awaitTermination()
    version_types = [version.split("-")[1] for version in warehouse.facts.versions()]
    assert version_types == ["changes", "changes", "merged", "changes"]
    assert collect_sorted(warehouse.facts.read(), "trips_yearly") == [(5,)]


def test_members_are_readable_before_merge(spark, tmp_path):
    append_rows(tmp_path, "raw_members", make_default_members())
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    options = StreamOptions(str(tmp_path / "checkpoint"), merge_every=20)
    upsert_member_stream(
        stream_raw_members(spark, str(tmp_path), options), warehouse, options
    ).awaitTermination()
    assert collect_sorted(warehouse.star().table("dim_margins"), "member_key") == [
        ("EST",)
    ]


def test_pending_fact_is_released_when_last_missing_member_arrives(spark, tmp_path):
    validator = StreamingForeignKeyValidator(spark, str(tmp_path / "watch"))
    options = StreamOptions(str(tmp_path / "checkpoint"))

    def process_available():
        streams = (
            read(spark, str(tmp_path), options)
            for read in (stream_raw_facts, stream_raw_members)
        )
        validator.start(*streams, options).awaitTermination()
        return collect_sorted(validator.waiting_facts()), collect_sorted(
            validator.released.read()
        )

    *other_members, period_member = make_default_members()
    append_rows(tmp_path, "raw_facts", [make_raw_fact(7)])
    append_rows(tmp_path, "raw_members", other_members)
    assert process_available() == ([(7, 1, 1, "period_key")], [])
    append_rows(tmp_path, "raw_members", [period_member])
    assert process_available() == ([], [(7, 1)])


def test_export_ingest_requires_manifest_and_records_rejections(spark, tmp_path):
    folder = write_export(
        tmp_path / "exports",
        1,
        metadata_text(),
        facts_text({"region_key": "X"}),
        issued=0,
    )
    write_export(tmp_path / "exports", 2, metadata_text(), facts_text({}))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    watch_export_folder(
        folder, warehouse, StreamOptions(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    assert collect_sorted(warehouse.rejections.read()) == [
        (1, "facts", ["dim_regions: unknown_codes"])
    ]
    assert warehouse.facts.read().isEmpty()


@pytest.mark.parametrize("in_catalog", [False, True])
def test_first_batch_materializes_base_rows_in_target(spark, tmp_path, in_catalog):
    data_dir = write_tables(
        tmp_path,
        fact_mobility=[make_stored_fact(region_key="old")],
        raw_facts=[make_raw_fact(1)],
    )
    root = str(tmp_path / "warehouse")
    namespace = generate_namespace_name() if in_catalog else None
    warehouse = Warehouse(spark, root, read_star(spark, data_dir), namespace)
    warehouse.create()
    options = StreamOptions(str(tmp_path / "checkpoint"), merge_every=20)
    upsert_fact_stream(
        stream_raw_facts(spark, data_dir, options), warehouse, options
    ).awaitTermination()
    assert collect_sorted(Warehouse(spark, root).star().facts, "region_key") == [
        ("C0",),
        ("old",),
    ]
    if in_catalog:
        assert collect_sorted(
            spark.table(f"{namespace}.fact_mobility"), "region_key"
        ) == [("C0",), ("old",)]


def test_malformed_manifest_is_rejected_without_blocking_other_exports(spark, tmp_path):
    for export_id in (1, 2):
        folder = write_export(
            tmp_path / "exports",
            export_id,
            metadata_text(),
            facts_text({"trips_daily": "1"}),
            0,
        )
    # These lines are deliberately corrupted.
    invalid_date_line = '{"export_id": 2, "issued_at": "2024-02-31T00:00:00Z"}'
    (tmp_path / "exports/2.manifest.json").write_text(f"{invalid_date_line}\nnot JSON")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    watch_export_folder(
        folder, warehouse, StreamOptions(str(tmp_path / "checkpoint"))
    ).awaitTermination()
    assert collect_sorted(warehouse.facts.read_with_lineage(), "source_id") == [(1,)]
    assert collect_sorted(warehouse.rejections.read()) == [
        (None, "layout", ["manifest line not JSON: broken"]),
        (2, "layout", [f"manifest line {invalid_date_line}: broken"]),
    ]


def test_batch_reads_only_files_referenced_by_its_manifests(spark, tmp_path):
    write_export(tmp_path / "new exports", 1, metadata_text(), facts_text())
    folder = write_export(
        tmp_path / "new exports", 2, metadata_text(), facts_text(), issued=0
    )
    input_files = []

    def record_input_files(manifests):
        input_files.extend(
            read_manifest_exports(manifests, folder).fact_files.files.inputFiles()
        )

    options = StreamOptions(str(tmp_path / "checkpoint"))
    for_each_batch(
        stream_manifests(spark, folder, options), record_input_files, options
    ).awaitTermination()
    assert sorted(Path(file).name for file in input_files) == [
        "2.facts.csv",
        "2.metadata.csv",
    ]
