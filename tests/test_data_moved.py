"""Tests for the shuffle volume, write volume and scan parallelism of fact table jobs."""

from functools import partial

import pytest

from starcube.etl.deliveries import from_exports
from starcube.model import FACT_ID_LENGTH, POPULATION, REGION
from starcube.operators import sieve, tuning
from starcube.operators.history import get_state_transitions
from starcube.plans import loads, streams
from starcube.sinks.keyed_table import KeyedTable
from starcube.sinks.warehouse import Warehouse
from starcube.sources.exports import read_export_folder
from starcube.sources.tables import read_star
from tests.builders import (
    DEFAULT_CELL,
    facts_text,
    append_rows,
    make_default_members,
    metadata_text,
    make_raw_fact,
    make_raw_member,
    make_stored_fact,
    stored_member,
    write_export,
    write_tables,
)
from tests.comparison import collect_sorted
from tests.work import recorded_stages

N_CELLS, N_FILES = 4_000, 40


@pytest.fixture(scope="module")
def cells(tmp_path_factory):
    """Write the same synthetic cube cells to the stored and raw fact tables, and return the folder.

    1% of the cells use an obsolete travel mode and belong to an invalid delivery.
    """
    cell_keys = [
        {"region_key": f"R{n // 40}", "population_key": f"P{n % 40}"}
        for n in range(N_CELLS)
    ]
    cell_keys = [
        keys
        | {"travel_mode_key": DEFAULT_CELL["travel_mode_key"] if n % 100 else "V11"}
        for n, keys in enumerate(cell_keys)
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("cells"),
        fact_mobility=[make_stored_fact(**keys, trips_yearly=1) for keys in cell_keys],
        dim_regions=[stored_member(f"R{n}") for n in range(N_CELLS // 40)],
        dim_population=[stored_member(f"P{n}") for n in range(40)],
        raw_members=make_default_members(),
    )
    raw_facts = [
        make_raw_fact(n, 1 if n % 100 else 2, **keys, trips_yearly="2")
        for n, keys in enumerate(cell_keys)
    ]
    for file_idx in range(N_FILES):
        append_rows(folder, "raw_facts", raw_facts[file_idx::N_FILES] + raw_facts[:1])
    return folder


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def count_shuffles_and_writes(spark, job, folder):
    """Return a job's shuffled and written row counts, each divided by ``N_CELLS`` and rounded."""
    with recorded_stages(spark) as stages:
        job(spark, folder).toArrow()
    return tuple(
        round(sum(getattr(stage, metric) for stage in stages) / N_CELLS)
        for metric in ("rows_shuffled", "rows_written")
    )


def test_revision_analysis_shuffles_and_writes_stored_and_landed_facts_once(
    spark, cells
):
    assert count_shuffles_and_writes(spark, loads.revision_analysis, cells) == (2, 2)


@pytest.mark.parametrize("rows_per_task", [None, 10])
def test_state_transitions_are_independent_of_rows_per_task(spark, rows_per_task):
    log_df = spark.range(64).selectExpr(
        "id < 60 AS key", "id", "if(id < 2, NULL, id div 2) AS batch"
    )
    transitions_df = get_state_transitions(
        log_df, ["key"], ["id"], ["id"], rows_per_task
    )
    expected = [(0, 1), *((n, n + 2) for n in range(1, 59, 2)), (61, 63)]
    assert (
        collect_sorted(
            transitions_df.selectExpr("previous.id AS old", "state.id AS new")
        )
        == expected
    )


def test_bounded_tasks_scales_shuffle_partitions_and_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), tuning.bounded_tasks(spark):
        with tuning.bounded_tasks(spark, spark.range(100 * tuning.SPLIT_BYTES)):
            assert (
                spark.conf.get(
                    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
                )
                == "1600"
            )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(
            tuning.SPLIT_BYTES
        )
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_retraction_adds_little_shuffle_overhead_to_the_load(spark, cells):
    retraction_job = partial(
        loads.delivery_retraction, deliveries=spark.sql("SELECT 2L AS delivery_id")
    )
    assert count_shuffles_and_writes(spark, retraction_job, cells)[0] == 2


def count_landed_fact_scans(spark, job, folder):
    """Count the stages of a job that scan all landed facts, raw or cleaned."""
    with recorded_stages(spark) as stages:
        job(spark, folder)
    return sum(
        stage.rows_read in (N_CELLS + N_FILES, 2 * N_CELLS + N_FILES)
        for stage in stages
    )


def test_retraction_selects_retracted_rows_once_and_validates_in_one_scan(spark, cells):
    retraction_job = partial(
        loads.delivery_retraction,
        deliveries=spark.sql("VALUES (1L), (2L) AS named(delivery_id)"),
    )
    # One scan each to clean the facts, load them, select the retracted rows and find the fallback rows.
    assert count_landed_fact_scans(spark, retraction_job, cells) == 4
    assert count_landed_fact_scans(spark, loads.delivery_retraction, cells) == 5


@pytest.mark.parametrize("max_words", [1, 1_000])
def test_bloom_filter_loses_no_rows_regardless_of_saturation(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
    input_df = spark.range(1_000)
    keys_df = spark.range(0, 1_000, 20).selectExpr("int(id) AS id")
    candidates_df, unmatched_df = sieve.split_candidates(input_df, keys_df, ["id"])
    assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(input_df)
    assert collect_sorted(
        sieve.bloom_semi_join(input_df, keys_df, ["id"])
    ) == collect_sorted(keys_df)


def test_bucketing_preserves_derived_and_custom_fact_ids(spark, tmp_path):
    facts = [
        make_stored_fact(),
        make_stored_fact(region_key="A", fact_id="given by hand"),
    ]
    star = read_star(spark, write_tables(tmp_path, fact_mobility=facts))
    warehouse = Warehouse(spark, f"{tmp_path}/target", star, region_buckets=3)
    warehouse.merge_pending_facts()
    assert warehouse.facts.is_merged() and collect_sorted(
        warehouse.facts.read()
    ) == collect_sorted(star.facts)


def test_large_first_delivery_is_shuffled_once_without_staging_its_change_set(
    spark, monkeypatch, cells
):
    for limit in ("max_unstaged_bytes", "max_staged_bytes", "max_broadcast_bytes"):
        monkeypatch.setattr(KeyedTable, limit, 0, raising=False)
    assert count_shuffles_and_writes(spark, loads.quarantine_load, cells) == (2, 2)


@pytest.fixture(scope="module")
def listed_cells(tmp_path_factory):
    """Write the same synthetic cube cells to the stored and raw fact tables, and return the folder.

    The raw facts belong to a single delivery that includes all of their dimension members.
    """
    cell_keys = [
        {"region_key": f"R{n // 40}", "population_key": f"P{n % 40}"}
        for n in range(N_CELLS)
    ]
    members = sorted(
        {
            (dimension.header, keys[dimension.column])
            for keys in cell_keys
            for dimension in (REGION, POPULATION)
        }
    )
    return write_tables(
        tmp_path_factory.mktemp("listed_cells"),
        fact_mobility=[make_stored_fact(**keys, trips_yearly=1) for keys in cell_keys],
        raw_facts=[
            make_raw_fact(n, **keys, trips_yearly="2")
            for n, keys in enumerate(cell_keys)
        ],
        raw_members=make_default_members()
        + [make_raw_member(n, *member) for n, member in enumerate(members)],
    )


def measure_shuffle_bytes_per_cell(spark, job, folder):
    """Return the bytes per cell of the job's largest shuffle of exactly ``N_CELLS`` rows."""
    with recorded_stages(spark) as stages:
        job(spark, folder)
    return (
        max(stage.bytes_shuffled for stage in stages if stage.rows_shuffled == N_CELLS)
        / N_CELLS
    )


def test_validated_load_shuffles_fewer_bytes_per_cell_than_fact_id_length(
    spark, listed_cells
):
    assert (
        measure_shuffle_bytes_per_cell(spark, loads.landed_delivery_load, listed_cells)
        < FACT_ID_LENGTH
    )


def test_quarantine_load_shuffles_fewer_bytes_per_cell_than_fact_id_length(
    spark, listed_cells
):
    assert (
        measure_shuffle_bytes_per_cell(spark, loads.quarantine_load, listed_cells)
        < FACT_ID_LENGTH
    )


def test_merge_with_small_shuffle_is_not_coalesced_into_one_task(
    spark, configure, monkeypatch, listed_cells
):
    monkeypatch.setattr(tuning, "SPLIT_BYTES", 16_000)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    configure("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    original_conf = spark.conf.getAll
    with recorded_stages(spark) as stages:
        loads.landed_delivery_load(spark, listed_cells)
    assert min(stage.n_tasks for stage in stages if stage.rows_written == N_CELLS) >= 4
    assert spark.conf.getAll == original_conf


def test_small_export_files_are_packed_into_few_tasks(spark, configure, tmp_path):
    configure("spark.sql.files.openCostInBytes", "4m")
    # Allow broadcast joins: after a shuffle, the output file count would not reflect the number of scan tasks.
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    n_cores = spark.sparkContext.defaultParallelism
    for export_id in range(100 * n_cores):
        write_export(tmp_path, export_id, metadata_text(), facts_text({}))
    facts_df = from_exports(read_export_folder(spark, str(tmp_path))).facts
    assert (
        facts_df.count() == 100 * n_cores and len(facts_df.inputFiles()) <= n_cores + 1
    )


def count_min_landed_fact_scan_tasks(spark, monkeypatch, job, folder):
    """Return the minimum task count across a job's landed fact scans, with splits sized for one task per file."""
    monkeypatch.setattr(tuning, "SPLIT_BYTES", 6_000, raising=False)
    with recorded_stages(spark) as stages:
        job(spark, folder)
    return min(
        stage.n_tasks for stage in stages if stage.rows_read == N_CELLS + N_FILES
    )


def test_archive_scan_tasks_scale_with_input_size(spark, monkeypatch, cells):
    assert (
        count_min_landed_fact_scan_tasks(
            spark, monkeypatch, streams.stream_clean_archive, cells
        )
        >= N_FILES
    )


def test_dimension_recode_does_not_shuffle_unaffected_facts(spark, cells):
    assert count_shuffles_and_writes(spark, loads.dimension_recode, cells)[0] == 0


@pytest.mark.parametrize("max_unstaged_bytes", [0, 10**9])
def test_upsert_scan_tasks_scale_with_input_size(
    spark, monkeypatch, cells, max_unstaged_bytes
):
    monkeypatch.setattr(KeyedTable, "max_unstaged_bytes", max_unstaged_bytes)
    assert (
        count_min_landed_fact_scan_tasks(spark, monkeypatch, loads.upsert_facts, cells)
        >= N_FILES
    )


def test_incremental_refresh_scan_tasks_scale_with_input_size(
    spark, monkeypatch, cells
):
    assert (
        count_min_landed_fact_scan_tasks(
            spark, monkeypatch, loads.report_incremental_refresh, cells
        )
        >= N_FILES
    )


def test_streaming_upsert_scan_tasks_scale_with_input_size(spark, monkeypatch, cells):
    assert (
        count_min_landed_fact_scan_tasks(
            spark, monkeypatch, streams.stream_fact_upsert, cells
        )
        >= N_FILES
    )
