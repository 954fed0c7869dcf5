"""Test scalability and cluster compatibility: scan pruning, shuffle counts, codegen size and shared scratch storage."""

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from starcube import scratch
from starcube.analytics import withheld
from starcube.cli import get_jobs
from starcube.filesystem import Folder
from starcube.operators import neighbours
from starcube.operators.upsert import deduplicate_by_key
from starcube.plans import reports
from starcube.sources import archive
from starcube.sources.tables import read_raw_facts
from starcube.streaming.quality import daily_quality
from tests.comparison import REFERENCE_QUERIES, assert_matches_sql, get_query_plan

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_METHOD_BYTES = 8_000


def test_reports_use_column_pruning_and_predicate_pushdown(spark, data_folders):
    plan = get_query_plan(
        reports.shopping_trips_by_urbanisation(spark, data_folders["sample"])
    )
    assert "EqualTo(margin_key,EST)" in plan and "EqualTo(population_key,P05)" in plan
    assert not re.search("fact_id|distance_yearly|description", plan)


def test_shopping_report_is_sorted_descending_with_nulls_first(spark, data_folders):
    totals = [
        row.total_trips
        for row in reports.shopping_trips(spark, data_folders["sample"]).collect()
    ]
    assert totals == sorted(
        totals, key=lambda total: (total is None, total), reverse=True
    )


@pytest.mark.parametrize(
    "name",
    [
        "shopping_trips",
        "west_bike_km",
        "join_star",
        "region_vs_country",
        "region_ancestors",
    ],
)
def test_jobs_do_not_require_broadcast_joins(spark, configure, data_folders, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = get_jobs()[name](spark, data_folders["awkward"])
    assert "Broadcast" not in get_query_plan(result_df)
    assert_matches_sql(result_df, data_folders["awkward"], REFERENCE_QUERIES[name])


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("measures_long", 0),
        ("csv_scan", 0),
        ("dimension_extract", 0),
        ("modal_split", 1),
        ("year_over_year", 1),
        ("mobility_rollup", 1),
        ("withheld_cell_raking", 1),
        ("upsert_keyed", 2),
    ],
)
def test_number_of_shuffles(spark, data_folders, name, n_shuffles):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_query_plan(get_jobs()[name](spark, data_folders["sample"])),
            )
        )
        == n_shuffles
    )


def get_max_method_size(df):
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")))
    )


@pytest.mark.parametrize("name", ["fact_change_feed", "fact_files_conform"])
def test_job_codegen_methods_stay_below_jit_limit(spark, configure, data_folders, name):
    configure("spark.sql.adaptive.enabled", False)
    assert (
        get_max_method_size(get_jobs()[name](spark, data_folders["sample"]))
        < MAX_METHOD_BYTES
    )


@pytest.mark.parametrize("profile", [daily_quality])
def test_profile_codegen_methods_stay_below_jit_limit(
    spark, configure, data_folders, profile
):
    configure("spark.sql.adaptive.enabled", False)
    assert (
        get_max_method_size(profile(read_raw_facts(spark, data_folders["sample"])))
        < MAX_METHOD_BYTES
    )


def test_deduplication_partially_aggregates_hot_key_before_shuffle(spark):
    skewed_df = spark.range(0, 3_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id", "hex(id) AS text"
    )
    plan = get_query_plan(
        deduplicate_by_key(skewed_df, ["key"], ["id"], ["text"]), "simple"
    )
    assert re.search("Exchange.*partial_max_by", plan, re.DOTALL)


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    pickled_functions = cloudpickle.dumps(
        [
            withheld._rake,
            withheld._compute_exposure_rounds,
            neighbours._search_leaf,
            archive._write_files,
        ]
    )
    script = "import pickle, sys; sys.modules['starcube'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        [path] = scratch.materialize(spark.range(1).coalesce(1)).inputFiles()
        assert Folder(spark, path).uri.startswith(
            Folder(spark, scratch.get_scratch_root(spark)).uri
        )
    assert not Folder(spark, path).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        scratch.get_scratch_root(SimpleNamespace(conf=conf, sparkContext=spark_context))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
