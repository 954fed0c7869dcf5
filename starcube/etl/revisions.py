"""Change tracking for deliveries: upsert previews and the version history that upserts would overwrite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.etl.cleaning import timestamp_literal
from starcube.etl.deliveries import Deliveries
from starcube.etl.loading import validate
from starcube.functions.figures import safe_divide
from starcube.model import CODE_COLUMNS, FACT_TABLE, MEASURE_COLUMNS, LOAD_ORDER, PERIOD
from starcube.operators.history import get_state_transitions, build_version_history
from starcube.operators.reshape import union_all
from starcube.operators.upsert import deduplicate_by_key, upsert
from starcube.scratch import materialize, materialize_large
from starcube.sources.tables import StarSchema


def build_change_feed(stored_facts: DataFrame, delivered_facts: DataFrame) -> DataFrame:
    """Classify each delivered fact by whether an upsert would insert it, update its measures or leave it unchanged."""
    latest = deduplicate_by_key(
        delivered_facts, ["fact_id"], LOAD_ORDER, MEASURE_COLUMNS
    )
    stored = stored_facts.select("fact_id", F.struct(*MEASURE_COLUMNS).alias("old"))
    n_changed_expr = " + ".join(
        f"int(NOT {measure} <=> old.{measure})" for measure in MEASURE_COLUMNS
    )
    return (
        latest.join(stored, "fact_id", "left")
        .withColumn("n_changed", F.expr(f"if(old IS NULL, NULL, {n_changed_expr})"))
        .selectExpr(
            "fact_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN n_changed > 0 THEN 'update' ELSE 'unchanged' END AS change_type",
            "n_changed",
            "old.trips_yearly AS old_trips",
            "trips_yearly AS new_trips",
        )
    )


def compute_revision_stats(
    stored_facts: DataFrame, delivered_facts: DataFrame
) -> DataFrame:
    """Compute how often and how much values change between consecutive fact versions, per period and measure.

    The stored row counts as one version, as does each delivery's last row for the fact. Versions after the first are
    ``restated``. A measure is ``revised`` from one number to another, ``filled`` from null or ``withdrawn`` to null.
    The means cover revised values only.
    """
    state_columns = [PERIOD.column, *MEASURE_COLUMNS]
    delivered = delivered_facts.select(
        "fact_id", *state_columns, *LOAD_ORDER, F.struct("delivery_id").alias("batch")
    )
    versions = union_all([stored_facts.select("fact_id", *state_columns), delivered])
    transitions = get_state_transitions(
        versions, ["fact_id"], LOAD_ORDER, state_columns
    )
    stats = transitions.groupBy(f"state.{PERIOD.column}").agg(
        F.array(*map(_aggregate_revisions, MEASURE_COLUMNS)).alias("sizes")
    )
    return materialize_large(
        stats.select(PERIOD.column, F.inline("sizes")), "revision_sizes"
    )


def _aggregate_revisions(figure: str) -> Column:
    """Aggregate one measure's changes from ``previous`` to ``state`` into a struct of revision statistics."""
    old = F.col(f"previous.{figure}")
    new = F.col(f"state.{figure}")
    revision = new - old
    n_revised = F.count_if(new != old)
    return F.struct(
        F.lit(figure).alias("measure"),
        F.count("*").alias("n_restated"),
        n_revised.alias("n_revised"),
        F.count_if(old.isNull() & new.isNotNull()).alias("n_filled"),
        F.count_if(old.isNotNull() & new.isNull()).alias("n_withdrawn"),
        safe_divide(F.sum(revision), n_revised).alias("mean_revision"),
        safe_divide(F.sum(F.abs(revision)), n_revised).alias("mean_absolute_revision"),
    )


def get_earliest_as_of(star: StarSchema, not_before: datetime) -> datetime:
    """Return the later of ``not_before`` and the latest ingestion timestamp in the star schema."""
    audit_times = star.facts.select("ingested_at").union(
        star.members.select("ingested_at")
    )
    offset_micros = F.unix_micros(F.max("ingested_at")) - F.unix_micros(
        timestamp_literal(not_before)
    )
    return not_before + timedelta(
        microseconds=audit_times.agg(F.greatest(offset_micros, F.lit(0))).first()[0]
    )


def star_as_of(
    star: StarSchema,
    deliveries: Iterable[Deliveries],
    as_of: datetime,
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> StarSchema:
    """Build a snapshot of titles, codes and ``measures`` by replaying the deliveries issued before ``as_of``.

    Deliveries that fail validation are skipped. The star schema keeps no history, so a timestamp before its last
    write raises ``ValueError``.
    """
    if get_earliest_as_of(star, as_of) > as_of:
        raise ValueError(
            f"the star has rows written after {as_of}, so its state at that instant is unknown"
        )
    batches = [
        validate(_filter_started_before(batch, as_of), as_of) for batch in deliveries
    ]

    def replay_upserts(
        stored: DataFrame,
        updates: Iterable[DataFrame],
        keys: list[str],
        update_columns: Sequence[str],
    ) -> DataFrame:
        return upsert(
            stored,
            union_all(updates).where(F.col("issued_at") < timestamp_literal(as_of)),
            keys,
            LOAD_ORDER,
            update_columns,
        )

    member_key = ["table_name", "member_key"]
    members = replay_upserts(
        star.members.select(*member_key, "title"),
        (b.members for b in batches),
        member_key,
        ["title"],
    )
    facts = replay_upserts(
        star.facts.select("fact_id", *CODE_COLUMNS, *measures),
        (b.facts for b in batches),
        ["fact_id"],
        measures,
    )
    members, facts = materialize(members, "members"), materialize_large(
        facts.drop("fact_id"), "facts"
    )
    return StarSchema(
        lambda name: (
            facts if name == FACT_TABLE else members.where(F.col("table_name") == name)
        ),
        star.codes,
    )


def _filter_started_before(deliveries: Deliveries, as_of: datetime) -> Deliveries:
    """Keep deliveries started before ``as_of`` intact for validation, and drop rows issued after they all ended."""
    issue_times = union_all(
        df.select("delivery_id", "issued_at")
        for df in (deliveries.members, deliveries.facts)
    )
    time_ranges = issue_times.groupBy("delivery_id").agg(
        F.min("issued_at").alias("begun"), F.max("issued_at").alias("ended")
    )
    started = materialize(
        time_ranges.where(F.col("begun") < timestamp_literal(as_of)), "due"
    )
    cutoff = F.timestamp_micros(
        F.lit(started.agg(F.unix_micros(F.max("ended"))).first()[0]).cast("long")
    )
    is_within_cutoff = F.isnull("issued_at") | (F.col("issued_at") <= cutoff)
    findings = deliveries.findings.join(started, "delivery_id", "left_semi")
    return Deliveries(
        deliveries.members.where(is_within_cutoff),
        deliveries.facts.where(is_within_cutoff),
        findings,
    )


def build_fact_history(
    stored_facts: DataFrame, delivered_facts: DataFrame
) -> DataFrame:
    """Return the version history of each fact's measures."""
    return _build_history(stored_facts, delivered_facts, ["fact_id"], MEASURE_COLUMNS)


def build_member_history(
    stored_members: DataFrame, delivered_members: DataFrame
) -> DataFrame:
    """Return the version history of each member's title and description."""
    return _build_history(
        stored_members,
        delivered_members,
        ["table_name", "member_key"],
        ["title", "description"],
    )


def _build_history(
    stored: DataFrame,
    delivered: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    # Stored rows have a null load order, so they sort before all delivered rows.
    states = [
        stored.selectExpr(*keys, *tracked_columns, "ingested_at AS valid_from"),
        delivered.selectExpr(
            *keys, *tracked_columns, "issued_at AS valid_from", *LOAD_ORDER
        ),
    ]
    return build_version_history(union_all(states), keys, LOAD_ORDER, tracked_columns)
