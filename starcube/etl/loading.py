"""Validate each delivery, then upsert the dimension members and facts of those that passed."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.etl import validation
from starcube.etl.cleaning import stamp, to_storage_format
from starcube.etl.deliveries import Deliveries
from starcube.model import DIMENSION_TABLES, FACT_TABLE, STAR_TABLES
from starcube.operators.reshape import union_all
from starcube.scratch import materialize
from starcube.sinks.warehouse import StarStore, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedBatch:
    """Validation results for all deliveries, and the rows of the valid ones, ready to upsert."""

    verdicts: DataFrame
    members: DataFrame
    facts: DataFrame
    n_passed: int
    n_rejected: int
    rows_submitted: dict[str, int]

    @property
    def dimension_rows(self) -> int:
        return sum(self.rows_submitted[table] for table in DIMENSION_TABLES)

    @property
    def fact_rows(self) -> int:
        return self.rows_submitted[FACT_TABLE]


def validate(
    deliveries: Deliveries, run_at: datetime, strict: bool = False
) -> ValidatedBatch:
    """Validate the deliveries and log the outcome. With ``strict``, any rejection raises ``ValidationError``."""
    verdicts = materialize(validation.verdicts(deliveries), "verdicts")
    if strict:
        validation.require_passed(verdicts)
    is_valid = f"verdict = '{validation.PASSED}'"
    n_passed, n_rejected, *submitted_counts = verdicts.selectExpr(
        f"count_if({is_valid})",
        f"count_if(NOT {is_valid})",
        *(
            f"coalesce(sum({table}) FILTER (WHERE {is_valid}), 0)"
            for table in STAR_TABLES
        ),
    ).first()
    rejected_ids = validation.rejections(verdicts).select("delivery_id")
    batch = ValidatedBatch(
        verdicts,
        members=stamp(
            deliveries.members.join(rejected_ids, "delivery_id", "left_anti"), run_at
        ),
        facts=stamp(
            to_storage_format(
                deliveries.facts.join(rejected_ids, "delivery_id", "left_anti")
            ),
            run_at,
        ),
        n_passed=n_passed,
        n_rejected=n_rejected,
        rows_submitted=dict(zip(STAR_TABLES, submitted_counts)),
    )
    _log_outcome(batch)
    return batch


def load(
    deliveries: Deliveries, target: StarStore, run_at: datetime, strict: bool = False
) -> ValidatedBatch:
    """Validate the deliveries, then upsert dimensions before facts to preserve referential integrity.

    A rejected delivery is recorded in the target's ``rejections`` and, unless ``strict``, does not block the others.
    Each write is atomic and idempotent, so an interrupted load can be completed by rerunning it.
    """
    batch = validate(deliveries, run_at, strict)
    record_rejections(batch, target)
    if batch.n_passed:
        target.upsert_members(batch.members)
        target.upsert_facts(batch.facts)
    return batch


def record_rejections(batch: ValidatedBatch, target: StarStore) -> None:
    """Record the rejected deliveries and their rejection reasons in the target."""
    if batch.n_rejected:
        target.record_rejections(validation.rejections(batch.verdicts))
        log.warning(
            "%d deliveries were rejected; the target's table of rejections says why",
            batch.n_rejected,
        )


def summarize_export_results(batch: ValidatedBatch) -> DataFrame:
    """Return the load status and submitted row counts for each export."""
    is_valid = f"verdict = '{validation.PASSED}'"
    return batch.verdicts.selectExpr(
        "delivery_id AS export_id",
        f"if({is_valid}, 'loaded', 'rejected') AS status",
        f"if({is_valid}, member_rows, 0) AS dimension_rows",
        f"if({is_valid}, fact_rows, 0) AS fact_rows",
    )


def load_with_summary(
    deliveries: Deliveries, warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    """Like ``load``, but return the submitted, inserted, updated and final row counts for each star schema table."""

    def build_row_counters(
        members: DataFrame, facts: DataFrame, name: str
    ) -> list[DataFrame]:
        counter = f"1 AS {name}"
        return [
            members.selectExpr("table_name", counter),
            facts.selectExpr(f"'{FACT_TABLE}' AS table_name", counter),
        ]

    before = warehouse.star()
    batch = validate(deliveries, run_at)
    record_rejections(batch, warehouse)
    written = warehouse.upsert_members(batch.members), warehouse.upsert_facts(
        batch.facts, derive_ids=True
    )
    after = warehouse.star()

    submitted_values = ", ".join(
        f"('{table}', {n_rows}L)" for table, n_rows in batch.rows_submitted.items()
    )
    count_dfs = [
        warehouse.spark.sql(
            f"VALUES {submitted_values} AS tables(table_name, submitted)"
        ),
        *build_row_counters(before.members, before.facts, "before"),
        *build_row_counters(after.members, after.facts, "after"),
        *build_row_counters(*written, "written"),
    ]
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("before", "after", "written", "submitted")
    )
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(*sums)
        .selectExpr(
            "table_name",
            "submitted AS rows_submitted",
            "after - before AS rows_inserted",
            "written - (after - before) AS rows_updated",
            "after AS rows_after",
        )
    )


def log_submitted_counts(changes: DataFrame) -> None:
    """Log the number of rows submitted per table in a warehouse change set."""
    table = (
        F.col("table_name") if "table_name" in changes.columns else F.lit(FACT_TABLE)
    )
    for name, n_rows in sorted(
        changes.groupBy(table).agg(F.sum("n_records")).take(len(STAR_TABLES))
    ):
        log.info("%s: %d rows submitted", name, n_rows)


def _log_outcome(batch: ValidatedBatch) -> None:
    log.info(
        "%d deliveries passed and %d were rejected", batch.n_passed, batch.n_rejected
    )
    for table, n_rows in batch.rows_submitted.items():
        log.info("%s: %d rows submitted", table, n_rows)
    log.info("all dimensions: %d rows submitted", batch.dimension_rows)
