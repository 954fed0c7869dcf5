"""Materialized aggregates of a keyed fact table, refreshed incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcube.model import REGION
from starcube.scratch import materialize_large
from starcube.sinks.keyed_table import KeyedTable
from starcube.sinks.versions import SnapshotTable

_MEASURE = "trips_yearly"


class TripTotals:
    """Materialized ``n_facts`` and sum of ``trips_yearly``, grouped by columns that upserts never change.

    Each refresh ends by checkpointing the fact table version. The next one recomputes and upserts only the groups
    with rows written since then, reading only the partitions that can contain their facts. Totals are recomputed
    rather than incremented, so a refresh is safe to repeat, skip or interrupt.

    Totals by region are stored in ``region_buckets`` buckets; by default the count is derived from the first write.
    A refresh rewrites only the buckets that contain recomputed totals.
    """

    def __init__(
        self,
        facts: KeyedTable,
        path: str,
        group_columns: Sequence[str],
        region_buckets: int | None = None,
    ):
        self._facts = facts
        self._groups = list(group_columns)
        keys = ["measure", *group_columns]
        columns = [
            *(f"{name} string" for name in keys),
            "n_facts bigint",
            "total_trips decimal(22,2)",
        ]
        self._table = KeyedTable(
            facts.spark,
            path,
            StructType.fromDDL(", ".join(columns)),
            keys,
            update_columns=["n_facts", "total_trips"],
            partition_by="measure",
            bucket_by=REGION.column if REGION.column in group_columns else None,
            n_buckets=region_buckets,
        )
        self._reflected = SnapshotTable(
            facts.spark, f"{path}/reflected", "version bigint"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("measure")

    def refresh(self) -> None:
        version = self._facts.latest_version()
        checkpoint = self._reflected.read().first()
        if checkpoint and checkpoint.version == version:
            return
        changed = self._facts.written_since(checkpoint.version) if checkpoint else None
        if changed is None:
            totals = materialize_large(
                self._add_up(self._facts.read(), version), "totals"
            )
            self._table.replace(self._table.read(), totals)
        elif not (
            changed_groups := materialize_large(
                changed.select(*self._groups).distinct(), "touched_groups"
            )
        ).isEmpty():
            totals = self._add_up(
                self._facts.read_around_writes(checkpoint.version, self._groups),
                version,
            )
            # Spark pushes this join below the aggregate only when the changed groups are small enough to broadcast.
            self._table.upsert(totals.join(changed_groups, self._groups, "left_semi"))
        self._reflected.replace(self._facts.spark.sql(f"SELECT {version}L AS version"))

    def _add_up(self, facts: DataFrame, version: int) -> DataFrame:
        totals = facts.groupBy(*self._groups).agg(
            F.count("*").alias("n_facts"), F.sum(_MEASURE).alias("total_trips")
        )
        load_order = (
            "timestamp(NULL) AS issued_at",
            f"{version}L AS source_id",
            "0L AS record_no",
        )
        return totals.selectExpr(f"'{_MEASURE}' AS measure", "*", *load_order)
