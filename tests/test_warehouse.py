"""Tests for repeated, late-arriving, partial and failed upserts into the Parquet warehouse."""

from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starcube.analytics.selection import filter_matched_facts
from starcube.etl.attributes import load_attributes, with_attributes
from starcube.etl.quarantine import (
    flag_invalid_facts,
    load_with_quarantine,
    get_quarantine_table,
)
from starcube.etl.totals import TripTotals
from starcube.model import (
    FACT_HEADERS,
    MARGIN,
    RAW_FACTS_SCHEMA,
    RAW_MEMBERS_SCHEMA,
    REGION,
)
from starcube.plans import loads
from starcube.sinks.catalog import generate_namespace_name
from starcube.sinks.warehouse import Warehouse
from starcube.sources.exports import read_export_folder
from starcube.sources.tables import read_star
from tests.builders import (
    RUN_AT,
    day,
    make_delivered_facts,
    fact_id,
    facts_text,
    make_default_members,
    make_raw_fact,
    make_raw_member,
    make_stored_fact,
    stored_member,
    write_export,
    write_tables,
)
from tests.comparison import sort_rows, get_query_plan, collect_sorted


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


def get_trips_by_region(warehouse):
    return dict(collect_sorted(warehouse.facts.read(), "region_key", "trips_yearly"))


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files so that reading any of them inside the block fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.mark.parametrize(
    ("max_unstaged_bytes", "max_broadcast_bytes"), [(10**6, 0), (0, 0), (0, 10**6)]
)
def test_initial_load_is_consistent_across_size_thresholds(
    spark, tmp_path, max_unstaged_bytes, max_broadcast_bytes
):
    stored = [make_stored_fact(region_key=region, trips_yearly=1) for region in "AB"]
    warehouse = Warehouse(
        spark,
        f"{tmp_path}/target",
        read_star(spark, write_tables(tmp_path, fact_mobility=stored)),
    )
    warehouse.facts.max_unstaged_bytes, warehouse.facts.max_broadcast_bytes = (
        max_unstaged_bytes,
        max_broadcast_bytes,
    )
    make_delivered_facts(spark, 2, B=None, C=3).union(
        make_delivered_facts(spark, 1, C=9)
    ).write.parquet(f"{tmp_path}/delivery")
    changes = warehouse.upsert_facts(spark.read.parquet(f"{tmp_path}/delivery"))
    assert collect_sorted(changes, "region_key", "trips_yearly", "n_records") == [
        ("B", None, 1),
        ("C", 3, 2),
    ]
    assert all("-merged/" in file for file in changes.inputFiles()) == bool(
        max_unstaged_bytes
    )
    assert get_trips_by_region(Warehouse(spark, warehouse.root)) == {
        "A": 1,
        "B": None,
        "C": 3,
    }


# Synthetic codes whose fact IDs collide, because the pipe is also the delimiter in the hash input.
BAR_IN_REGION = {"region_key": "A|B", "period_key": "C"}
BAR_IN_PERIOD = {"region_key": "A", "period_key": "B|C"}
EDGE_CASE_BASES = {
    "empty": [],
    "repeats and bars": [
        {"region_key": "A"},
        {"region_key": "A"},
        {"margin_key": ""},
        BAR_IN_REGION,
    ],
    "misfiled": [{"fact_id": fact_id(region_key="A"), "region_key": "old"}],
    "null code": [{"fact_id": fact_id(region_key="nan"), "region_key": None}],
    "null id": [{"fact_id": None, "region_key": "A"}],
}


@pytest.mark.parametrize(
    ("base", "is_staged"),
    [*((name, False) for name in EDGE_CASE_BASES), ("repeats and bars", True)],
)
def test_derive_ids_does_not_affect_table_or_change_set(
    spark, tmp_path, base, is_staged
):
    stored = [
        make_stored_fact(**{name: value or "" for name, value in row.items()}) | row
        for row in EDGE_CASE_BASES[base]
    ]
    fact_keys = [
        *({"region_key": region} for region in ("A", "A", "nan", "", "é")),
        BAR_IN_REGION,
        BAR_IN_PERIOD,
    ]
    incoming = [
        make_stored_fact(**keys, trips_yearly=n, ingested_at=RUN_AT)
        for n, keys in enumerate(fact_keys)
    ]
    star = read_star(spark, write_tables(tmp_path / "base", fact_mobility=stored))
    facts = read_star(
        spark, write_tables(tmp_path / "landed", fact_mobility=incoming * 2)
    ).facts
    facts = facts.selectExpr(
        "*",
        "ingested_at AS issued_at",
        "bigint(trips_yearly) AS source_id",
        "0 AS record_no",
    )

    def run_upsert(derive_ids):
        warehouse = Warehouse(spark, f"{tmp_path}/{derive_ids}", star)
        if is_staged:
            warehouse.facts.max_unstaged_bytes = 0
        return collect_sorted(
            warehouse.upsert_facts(facts, derive_ids)
        ), collect_sorted(warehouse.facts.read_with_lineage())

    assert run_upsert(derive_ids=True) == run_upsert(derive_ids=False)


def test_upsert_with_derived_ids_keeps_latest_delivery(spark, warehouse):
    warehouse.upsert_facts(make_delivered_facts(spark, 5, A=1, B=2))
    warehouse.upsert_facts(
        make_delivered_facts(spark, 1, A=7).union(
            make_delivered_facts(spark, 9, B=None)
        ),
        derive_ids=True,
    )
    assert collect_sorted(warehouse.facts.read(), "region_key", "trips_yearly") == [
        ("A", 1),
        ("B", None),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_latest_delivery_wins_regardless_of_write_order(
    spark, warehouse, max_broadcast_bytes
):
    warehouse.facts.max_broadcast_bytes = max_broadcast_bytes
    warehouse.upsert_facts(make_delivered_facts(spark, 5, A=1, B=2, C=3))
    warehouse.facts.enqueue(make_delivered_facts(spark, 9, B=None, D=4))
    warehouse.facts.enqueue(make_delivered_facts(spark, 1, A=7, D=7, E=5))
    expected = {"A": 1, "B": None, "C": 3, "D": 4, "E": 5}
    assert get_trips_by_region(warehouse) == expected
    assert not warehouse.facts.merge_pending(at_least=3)
    assert warehouse.facts.merge_pending()
    assert get_trips_by_region(warehouse) == expected


def test_rerun_updates_only_ingested_at(spark, warehouse):
    facts = make_delivered_facts(spark, 0, A=1)
    warehouse.upsert_facts(facts)
    before = warehouse.facts.read()
    warehouse.upsert_facts(facts.withColumn("ingested_at", F.lit(day(400))))
    assert collect_sorted(before, "ingested_at") == [(RUN_AT,)]
    assert collect_sorted(warehouse.facts.read()) == collect_sorted(
        before.withColumn("ingested_at", F.lit(day(400)))
    )


def test_upsert_rewrites_only_affected_period_partitions(spark, warehouse):
    warehouse.upsert_facts(
        make_delivered_facts(spark, 0, "Y2021", A=1).union(
            make_delivered_facts(spark, 0, "Y2022", B=2)
        )
    )
    before = {period: location for period, _, location in warehouse.facts.partitions()}
    warehouse.upsert_facts(make_delivered_facts(spark, 1, "Y2022", B=3))
    after = {period: location for period, _, location in warehouse.facts.partitions()}

    assert get_trips_by_region(warehouse) == {"A": 1, "B": 3}
    assert after["Y2021"] == before["Y2021"] and after["Y2022"] != before["Y2022"]
    superseded = warehouse.facts.superseded_locations()
    assert before["Y2022"] in superseded and not set(superseded) & set(after.values())


def test_small_change_set_does_not_shuffle_table(spark, configure, warehouse):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse.upsert_facts(make_delivered_facts(spark, 0, A=1))
    warehouse.facts.enqueue(make_delivered_facts(spark, 1, A=2))
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(warehouse.facts.read())
    warehouse.facts.max_broadcast_bytes = 0
    assert "Broadcast" not in get_query_plan(warehouse.facts.read())


def test_small_dimension_is_broadcast_regardless_of_other_dimension_sizes(
    spark, configure, tmp_path, warehouse
):
    regions = [stored_member(fact_id(region_key=str(n))) for n in range(20_000)]
    data_dir = write_tables(
        tmp_path, dim_regions=regions, dim_margins=[stored_member("EST")]
    )
    warehouse.copy_from(read_star(spark, data_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    star = warehouse.star()
    facts = make_delivered_facts(spark, 0, A=1)
    assert "Broadcast" in get_query_plan(filter_matched_facts(facts, star, MARGIN))
    assert "Broadcast" not in get_query_plan(filter_matched_facts(facts, star, REGION))


def test_empty_upsert_leaves_rows_unchanged(spark, warehouse):
    for facts in ({}, {"A": 1}, {}):
        warehouse.upsert_facts(make_delivered_facts(spark, 0, **facts))
    assert get_trips_by_region(warehouse) == {"A": 1}


def test_upsert_preserves_dimension_keys_of_existing_row(spark, tmp_path):
    mismatched_fact = make_stored_fact(
        fact_id=fact_id(region_key="A"),
        region_key="old",
        period_key="Y1999",
        trips_yearly=1,
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.facts.copy_from(
        read_star(spark, write_tables(tmp_path, fact_mobility=[mismatched_fact])).facts
    )
    warehouse.upsert_facts(make_delivered_facts(spark, 0, A=2))
    assert collect_sorted(
        warehouse.facts.read(), "region_key", "period_key", "trips_yearly"
    ) == [("old", "Y1999", 2)]


def test_failed_write_leaves_table_unchanged_and_needs_no_cleanup(spark, warehouse):
    warehouse.upsert_facts(make_delivered_facts(spark, 0, A=1))
    facts = make_delivered_facts(spark, 1, A=2, B=3)
    failing_facts = facts.withColumn(
        "trips_daily", F.raise_error("disk full").cast("decimal(10,2)")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.upsert_facts(failing_facts)
    assert get_trips_by_region(warehouse) == {"A": 1}
    warehouse.upsert_facts(facts)
    assert get_trips_by_region(warehouse) == {"A": 2, "B": 3}


def test_catalog_reflects_upserts_with_arbitrary_period_keys(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), namespace=generate_namespace_name())
    warehouse.create()
    periods = ["Y2022", "007", "it's 1/2", "é" * 300]
    for issued in (1, 2):
        facts = make_delivered_facts(spark, issued, A=issued).withColumn(
            "period_key", F.explode(F.lit(periods))
        )
        warehouse.upsert_facts(facts.withColumn("fact_id", F.md5("period_key")))
    warehouse.create()
    stored = spark.sql(
        f"SELECT period_key, trips_yearly FROM {warehouse.namespace.name}.fact_mobility"
    )
    assert collect_sorted(stored) == sort_rows((period, 2) for period in periods)


def test_ingested_at_defaults_to_write_time(spark, warehouse):
    started_at = datetime.now(UTC)
    warehouse.upsert_facts(make_delivered_facts(spark, 0, A=1).drop("ingested_at"))
    [(ingested_at,)] = collect_sorted(warehouse.facts.read(), "ingested_at")
    assert started_at <= ingested_at <= datetime.now(UTC)


def test_totals_reflect_upserts_after_skipped_or_repeated_refresh(spark, warehouse):
    totals = TripTotals(warehouse.facts, f"{warehouse.root}/totals", ["region_key"])
    warehouse.upsert_facts(make_delivered_facts(spark, 0, A=1, B=2, C=3))
    totals.refresh()
    warehouse.facts.enqueue(make_delivered_facts(spark, 1, "Y2021", A=10))
    warehouse.facts.enqueue(make_delivered_facts(spark, 2, B=None))
    for _ in range(2):
        totals.refresh()
        assert collect_sorted(totals.read()) == [
            ("A", 2, 11),
            ("B", 1, None),
            ("C", 1, 3),
        ]


def test_single_region_refresh_does_not_read_or_rewrite_other_buckets(spark, tmp_path):
    regions = {f"R{n}": n for n in range(12)}
    warehouse = Warehouse(spark, str(tmp_path), region_buckets=4)
    totals = TripTotals(
        warehouse.facts, f"{tmp_path}/totals", ["region_key"], region_buckets=4
    )
    warehouse.upsert_facts(
        make_delivered_facts(spark, 0, "Y2021", **regions).union(
            make_delivered_facts(spark, 0, **regions)
        )
    )
    totals.refresh()

    target_partition = (
        totals.read()
        .where("region_key = 'R1'")
        .select(F.input_file_name())
        .first()[0]
        .split("/")[-2]
    )
    partition_files = tmp_path.glob("*/*/partition=*/*.parquet")
    with unreadable(
        file
        for file in partition_files
        if file.parent.suffix != Path(target_partition).suffix
    ):
        for issued, trips in ((5, 100), (1, 7)):
            warehouse.upsert_facts(make_delivered_facts(spark, issued, R1=trips))
            totals.refresh()
        totals.refresh()

    assert [
        folder.name
        for folder in max(tmp_path.glob("totals/*-merged")).glob("partition=*")
    ] == [target_partition]
    expected = {region: 2 * trips for region, trips in regions.items()} | {"R1": 101}
    assert dict(collect_sorted(totals.read(), "region_key", "total_trips")) == expected


def test_quarantined_facts_are_deduplicated_and_loaded_when_member_arrives(
    spark, warehouse
):
    def load(members, facts):
        return load_with_quarantine(
            spark.createDataFrame(members, RAW_MEMBERS_SCHEMA), facts, warehouse, RUN_AT
        )

    raw_facts = [
        make_raw_fact(1),
        make_raw_fact(2, region_key=" NEW", trips_yearly="4"),
        make_raw_fact(3, time_daily="1e8"),
    ]
    quarantined = load(
        make_default_members(), spark.createDataFrame(raw_facts * 2, RAW_FACTS_SCHEMA)
    )
    assert collect_sorted(quarantined, "row_id", "reason", "raw_value") == [
        (2, "unknown_code", " NEW"),
        (3, "oversize", "1e8"),
    ]

    quarantined = load(
        [make_raw_member(9, "RegionCharacteristics", "NEW")], quarantined
    )
    assert collect_sorted(quarantined, "row_id", "reason") == [(3, "oversize")]
    assert get_trips_by_region(warehouse) == {"C0": None, "NEW": 4}
    assert len(get_quarantine_table(warehouse).superseded_locations()) == 1


def test_repeated_quarantine_load_deduplicates_edge_case_rows_by_id(spark, tmp_path):
    raw_facts = [
        make_raw_fact(n, region_key=key, trips_yearly=str(n))
        for n, key in enumerate(["C0", " C0 ", "A|B", None, ""])
    ]
    data_dir = write_tables(
        tmp_path,
        fact_mobility=[make_stored_fact(), make_stored_fact(region_key="kept")],
        raw_members=[*make_default_members(), make_raw_member(1, REGION.header, "A|B")],
        raw_facts=raw_facts * 2,
    )
    expected = sort_rows(
        (fact_id(region_key=key), key, n)
        for key, n in {"C0": 1, "A|B": 2, "kept": None}.items()
    )
    for _ in range(2):
        quarantined = loads.quarantine_load(spark, data_dir, f"{tmp_path}/target")
        assert collect_sorted(quarantined, "row_id", "reason") == [
            (3, "null_code"),
            (4, "unknown_code"),
        ]
        stored = Warehouse(spark, f"{tmp_path}/target").facts.read()
        assert (
            collect_sorted(stored, "fact_id", "region_key", "trips_yearly") == expected
        )


def test_new_attributes_load_automatically_and_are_null_for_earlier_facts(
    spark, tmp_path, warehouse
):
    deliveries = [
        {"region_key": "A", "Note": "first"},
        {"region_key": "B", "Source": " count "},
    ]
    for export_id, fact in enumerate(deliveries):
        text = facts_text(fact, headers=[*FACT_HEADERS, list(fact)[1]])
        folder = write_export(
            tmp_path / str(export_id), export_id, "", text, issued=export_id
        )
        attributes = load_attributes(read_export_folder(spark, folder), warehouse)
    facts = with_attributes(
        make_delivered_facts(spark, 0, A=1, B=2), attributes, ["Note", "Source"]
    )
    assert collect_sorted(facts, "region_key", "Note", "Source") == [
        ("A", "first", None),
        ("B", None, "count"),
    ]


def test_single_fact_upsert_does_not_read_or_rewrite_other_partitions(spark, tmp_path):
    regions = {f"R{n}": n for n in range(12)}
    original = Warehouse(spark, str(tmp_path), namespace=generate_namespace_name())
    original.facts.rows_per_bucket = 6
    original.create()
    original.upsert_facts(
        make_delivered_facts(spark, 0, "Y2021", **regions).union(
            make_delivered_facts(spark, 0, **regions)
        )
    )
    before = set(original.facts.partitions())
    assert len(before) > 4 and original.namespace.table("fact_mobility").count() == 24

    target_fact = original.facts.read().where(
        "region_key = 'R1' AND period_key = 'Y2022'"
    )
    target_partition = target_fact.select(F.input_file_name()).first()[0].split("/")[-2]
    with unreadable(
        file
        for file in tmp_path.glob("fact*/*/*/*.parquet")
        if file.parent.name != target_partition
    ):
        reopened = Warehouse(spark, str(tmp_path))
        reopened.upsert_facts(make_delivered_facts(spark, 1, R1=100))

    assert [
        Path(partition.location).name
        for partition in before - set(reopened.facts.partitions())
    ] == [target_partition]
    assert collect_sorted(
        reopened.facts.read().selectExpr("count(*)", "sum(trips_yearly)")
    ) == [(24, 2 * 66 + 99)]


def test_sql_inserts_are_preserved_across_repeated_create_and_later_writes(
    spark, tmp_path
):
    namespace = generate_namespace_name()
    root = str(tmp_path / "ware house")
    data_dir = write_tables(
        tmp_path, dim_regions=[stored_member("C0")], fact_mobility=[make_stored_fact()]
    )
    Warehouse(spark, root, namespace=namespace).create()
    for key in ("early", "late"):
        spark.sql(
            f"INSERT INTO {namespace}.dim_regions (member_key, title) VALUES ('{key}', 'By hand')"
        )
        fact = make_delivered_facts(spark, 0, **{key: 1}).select(
            *spark.table(f"{namespace}.fact_mobility").columns
        )
        fact.write.insertInto(f"{namespace}.fact_mobility")
        loads.star_schema_create(spark, data_dir, root, namespace)
    assert collect_sorted(spark.table(f"{namespace}.dim_regions"), "member_key") == [
        ("C0",),
        ("early",),
        ("late",),
    ]
    assert collect_sorted(spark.table(f"{namespace}.fact_mobility"), "region_key") == [
        ("C0",),
        ("early",),
        ("late",),
    ]
    with pytest.raises(ValueError, match="another namespace"):
        Warehouse(spark, str(tmp_path / "other"), namespace=namespace).create()


def test_sql_insert_preserves_period_key_with_path_separator(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), namespace=generate_namespace_name())
    period = "2022/23"
    warehouse.create()
    warehouse.upsert_facts(make_delivered_facts(spark, 0, period, A=1))
    table = f"{warehouse.namespace.name}.fact_mobility"
    make_delivered_facts(spark, 0, period, B=2).select(
        *spark.table(table).columns
    ).write.insertInto(table)
    warehouse.upsert_facts(make_delivered_facts(spark, 1, period, C=3))
    for facts in (spark.table(table), warehouse.facts.read()):
        assert collect_sorted(facts, "region_key", "period_key") == [
            (region, period) for region in "ABC"
        ]


def test_catalog_updates_only_changed_partitions(spark, monkeypatch, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "ware house"),
        namespace=generate_namespace_name(),
        region_buckets=4,
    )
    warehouse.create()
    monkeypatch.setattr(spark, "sql", Mock(wraps=spark.sql))

    def upsert_and_count_altered_partitions(facts):
        spark.sql.reset_mock()
        warehouse.upsert_facts(facts)
        return [
            call.args[0].count("PARTITION")
            for call in spark.sql.call_args_list
            if "ALTER" in call.args[0]
        ]

    assert upsert_and_count_altered_partitions(
        make_delivered_facts(spark, 0, **{f"R{n}": 1 for n in range(40)})
    ) == [4]
    # Re-adding a partition updates its location in the in-memory catalog, so no second statement is needed.
    assert upsert_and_count_altered_partitions(
        make_delivered_facts(spark, 1, R1=100)
    ) == [1]
    assert collect_sorted(
        warehouse.namespace.table("fact_mobility").selectExpr(
            "count(*)", "sum(trips_yearly)"
        )
    ) == [(40, 139)]


def test_rebuild_rejects_non_empty_target(spark, data_folders, warehouse):
    warehouse.upsert_facts(make_delivered_facts(spark, 0, A=1))
    with pytest.raises(ValueError, match="fresh target"):
        loads.warehouse_rebuild(spark, data_folders["empty"], warehouse.root)


def test_fact_validation_avoids_shuffle_regardless_of_dimension_size(
    spark, configure, data_folders
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    raw_facts = spark.read.parquet(f"{data_folders['sample']}/raw_facts.parquet")
    assert "hashpartitioning" not in get_query_plan(
        flag_invalid_facts(raw_facts, read_star(spark, data_folders["sample"]))
    )
