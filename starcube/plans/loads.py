"""Jobs that load deliveries into the star schema and track the resulting changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.analytics.selection import total
from starcube.analytics.standard_reports import build_all_reports
from starcube.analytics.views import count_facts_by_member
from starcube.etl import loading, revisions, validation
from starcube.etl.attributes import load_attributes
from starcube.etl.cleaning import add_fact_id, timestamp_literal, stamp
from starcube.etl.deliveries import from_exports, prepare_landed_members
from starcube.etl.quarantine import load_with_quarantine
from starcube.etl.recoding import Recoding, recode
from starcube.etl.retraction import retract
from starcube.etl.totals import TripTotals
from starcube.model import CODE_COLUMNS, LOAD_ORDER, MODE, MOTIVE, PERIOD, REGION
from starcube.operators.reshape import union_all
from starcube.operators.sieve import split_candidates
from starcube.operators.upsert import upsert
from starcube.plans.inputs import (
    DEFAULT_RUN_TIME,
    open_seeded_warehouse,
    read_delivered_exports,
    read_landed_deliveries,
    read_valid_landed_facts,
    read_valid_landed_members,
)
from starcube.scratch import materialize, materialize_large, scratch_path, scratch_scope
from starcube.sinks.catalog import temporary_namespace
from starcube.sinks.database import Database, embedded_database
from starcube.sinks.database_star import DatabaseStar
from starcube.sinks.warehouse import Warehouse
from starcube.sources.archive import FACTS, resolve_export_folder
from starcube.sources.exports import read_export_folder
from starcube.sources.tables import read_raw_facts, read_raw_members, read_star

# Default code mappings for ``dimension_recode``.
MERGED_CLASSES = (
    Recoding(MODE, {"V11": "V10", "V12": "V10"}, new_titles={"V10": "Car"}),
    Recoding(MOTIVE, {"0320": "0310"}),
)


def etl_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Read, clean, validate and upsert every export, and return a load summary."""
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    batch = loading.load(
        from_exports(read_delivered_exports(spark, data_dir)), warehouse, run_at
    )
    return loading.summarize_export_results(batch)


def etl_restart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Simulate a failure after the dimension upsert, rerun the load, and return the fact table.

    The two runs share no state other than the export and warehouse folders.
    """
    target = target or scratch_path(spark, "warehouse")
    with scratch_scope():
        export_folder = resolve_export_folder(spark, data_dir)
        batch = loading.validate(
            from_exports(read_export_folder(spark, export_folder)), run_at
        )
        open_seeded_warehouse(spark, data_dir, target).upsert_members(batch.members)

        reopened_warehouse = open_seeded_warehouse(spark, data_dir, target)
        loading.load(
            from_exports(read_export_folder(spark, export_folder)),
            reopened_warehouse,
            run_at,
        )
    return reopened_warehouse.facts.read()


def star_schema_create(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create and populate the star schema, rerun creation as on every startup, and describe its tables."""
    if namespace is None:
        with temporary_namespace(spark) as temp_namespace:
            return materialize(
                star_schema_create(spark, data_dir, target, temp_namespace),
                "description",
            )
    warehouse = Warehouse(
        spark, target or scratch_path(spark, "warehouse"), namespace=namespace
    )
    warehouse.create()
    warehouse.copy_from(read_star(spark, data_dir))
    warehouse.create()
    return warehouse.describe()


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Fully rebuild the star schema by replaying every export, and return the fact count per dimension member."""
    warehouse = Warehouse(spark, target or scratch_path(spark, "warehouse"))
    if not warehouse.is_unused():
        raise ValueError(
            f"a rebuild needs a fresh target, but {target} already holds tables"
        )
    warehouse.create()
    with scratch_scope():
        loading.load(
            from_exports(read_delivered_exports(spark, data_dir)), warehouse, run_at
        )
    return count_facts_by_member(warehouse.star())


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
    namespace: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: create the schema, load the exports, and build the four standard reports."""
    if namespace is None:
        with temporary_namespace(spark) as temp_namespace:
            return load_and_report(spark, data_dir, target, run_at, temp_namespace)
    warehouse = open_seeded_warehouse(spark, data_dir, target, namespace)
    warehouse.create()
    with scratch_scope():
        loading.load(
            from_exports(read_delivered_exports(spark, data_dir)), warehouse, run_at
        )
    return build_all_reports(warehouse.star())


def landed_delivery_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate the landed deliveries, upsert those that pass, and summarise the load per table."""
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    return loading.load_with_summary(
        read_landed_deliveries(spark, data_dir), warehouse, run_at
    )


def upsert_dimensions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the valid landed members and return the six dimension tables."""
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    loading.log_submitted_counts(
        warehouse.upsert_members(
            stamp(read_valid_landed_members(spark, data_dir), run_at)
        )
    )
    return warehouse.members.read()


def upsert_facts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the valid landed facts, keeping the latest delivery per key, and return the fact table."""
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    loading.log_submitted_counts(
        warehouse.upsert_facts(stamp(read_valid_landed_facts(spark, data_dir), run_at))
    )
    return warehouse.facts.read()


def upsert_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert regions, updating the title but preserving the original description and audit timestamp."""
    members = prepare_landed_members(
        read_raw_members(spark, data_dir).where(F.col("section_name") == REGION.header)
    )
    source = members.where("member_key IS NOT NULL").withColumn(
        "ingested_at", F.col("issued_at")
    )
    return upsert(
        read_star(spark, data_dir).dimension(REGION),
        source,
        ["member_key"],
        LOAD_ORDER,
        ["title"],
    )


def database_upsert(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Copy the stored facts to a database, upsert the landed facts, and aggregate the result by period.

    If ``database`` is omitted, an embedded database is used for the duration of the call.
    """
    if database is None:
        with embedded_database(spark, schema="mobility") as embedded_db:
            return materialize(
                database_upsert(spark, data_dir, embedded_db, run_at), "summary"
            )
    store = DatabaseStar(database)
    store.create_fact_table()
    store.copy_facts(read_star(spark, data_dir).facts)
    upserted_facts = store.upsert_facts(
        stamp(read_valid_landed_facts(spark, data_dir), run_at)
    )
    return (
        store.star()
        .facts.join(upserted_facts.select("fact_id", "n_records"), "fact_id", "left")
        .groupBy(PERIOD.column)
        .agg(
            F.count("*").alias("n_facts"),
            F.count("n_records").alias("n_delivered"),
            total("trips_yearly", "total_trips"),
            total("distance_yearly", "total_km"),
            total("time_yearly", "total_hours"),
        )
    )


def quarantine_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the valid landed facts and return the quarantined rows with their rejection reasons."""
    raw_members = read_raw_members(spark, data_dir)
    raw_facts = read_raw_facts(spark, data_dir)
    quarantined = load_with_quarantine(
        raw_members, raw_facts, open_seeded_warehouse(spark, data_dir, target), run_at
    )
    return quarantined.select(
        "row_id", "delivery_id", "reason", "column_name", "raw_value"
    )


def schema_evolution_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Store extra columns found in the fact files and return their values for each fact."""
    exports = read_delivered_exports(spark, data_dir, needed=[FACTS])
    return load_attributes(
        exports, open_seeded_warehouse(spark, data_dir, target), report
    )


def report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the landed facts and incrementally refresh the stored trip totals by motive, mode and region."""
    group_columns = [MOTIVE.column, MODE.column, REGION.column]
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    totals = TripTotals(warehouse.facts, f"{warehouse.root}/trip_totals", group_columns)
    totals.refresh()
    previous_totals = totals.read().selectExpr(
        *group_columns, "total_trips AS trips_before"
    )
    warehouse.upsert_facts(stamp(read_valid_landed_facts(spark, data_dir), run_at))
    totals.refresh()
    comparison = totals.read().join(previous_totals, group_columns, "left")
    return comparison.selectExpr(
        *group_columns, "n_facts", "trips_before", "total_trips AS trips_after"
    )


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of the landed facts, classifying each as an insert, an update or unchanged."""
    return revisions.build_change_feed(
        read_star(spark, data_dir).facts, read_valid_landed_facts(spark, data_dir)
    )


def fact_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each fact's measures so that past results can be reproduced."""
    return revisions.build_fact_history(
        read_star(spark, data_dir).facts, read_valid_landed_facts(spark, data_dir)
    )


def revision_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and magnitude of revisions to assess the reliability of newly published values."""
    return revisions.compute_revision_stats(
        read_star(spark, data_dir).facts, read_valid_landed_facts(spark, data_dir)
    )


def reports_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the four standard reports at a point in time, applying only valid deliveries issued before ``as_of``.

    Defaults to the later of 1 April 2024 and the star schema's last write. Timestamps before that write are rejected.
    """
    star = read_star(spark, data_dir)
    as_of = as_of or revisions.get_earliest_as_of(
        star, datetime(2024, 4, 1, tzinfo=UTC)
    )
    exports = read_delivered_exports(spark, data_dir).where(
        F.col("issued_at") < timestamp_literal(as_of)
    )
    deliveries = read_landed_deliveries(spark, data_dir), from_exports(exports)
    yearly_measures = ["trips_yearly", "distance_yearly", "time_yearly"]
    return build_all_reports(
        revisions.star_as_of(star, deliveries, as_of, yearly_measures)
    )


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each dimension member's title and description."""
    return revisions.build_member_history(
        read_star(spark, data_dir).members, read_valid_landed_members(spark, data_dir)
    )


def delivery_retraction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Load landed facts without delivery validation, roll back ``deliveries``, and return restored or deleted facts.

    ``deliveries`` must have a ``delivery_id`` column. It defaults to all deliveries that fail validation.
    """
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    # Fact IDs would dominate the size of the scratch table and can be recomputed from the codes.
    cleaned_facts = materialize_large(
        read_valid_landed_facts(spark, data_dir).drop("fact_id", "row_id"), "delivered"
    )
    delivered_facts = stamp(add_fact_id(cleaned_facts), run_at)
    warehouse.upsert_facts(delivered_facts)
    if deliveries is None:
        deliveries = validation.find_rejected_deliveries(
            read_landed_deliveries(spark, data_dir)
        )
    return retract(
        warehouse, deliveries, delivered_facts, read_star(spark, data_dir).facts, run_at
    )


def dimension_recode(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
    recodings: Sequence[Recoding] = MERGED_CLASSES,
) -> DataFrame:
    """Migrate the star schema to a new classification and return each fact with its source row count."""
    warehouse = open_seeded_warehouse(spark, data_dir, target)
    source_counts = recode(warehouse, recodings, run_at).select(
        *CODE_COLUMNS, "n_sources"
    )
    facts = warehouse.facts.read().drop("ingested_at")
    candidates, unaffected_facts = split_candidates(facts, source_counts, CODE_COLUMNS)
    facts_with_counts = union_all(
        [candidates.join(source_counts, list(CODE_COLUMNS), "left"), unaffected_facts]
    )
    return facts_with_counts.selectExpr(
        *facts.columns, "coalesce(n_sources, 1) AS n_sources"
    )
