"""Incrementally update the shopping trips report from a stream of fact revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcube.analytics.selection import (
    SHOPPING_KEYWORDS,
    filter_by_title,
    total,
    with_titles,
)
from starcube.etl.cleaning import strip_codes, prepare_valid_facts
from starcube.etl.deliveries import prepare_landed_facts
from starcube.etl.totals import TripTotals
from starcube.model import CODE_COLUMNS, MODE, MOTIVE, REGION
from starcube.sinks.versions import SnapshotTable
from starcube.sinks.warehouse import open_fact_table
from starcube.sources.tables import StarSchema
from starcube.streaming.runner import StreamOptions, for_each_batch

_REPORT_SCHEMA = "travel_mode string, urbanization_level string, n_cells bigint, total_trips decimal(22,2)"


class LiveShoppingReport:
    """Shopping trip totals by mode and region title, initialized from ``star`` and stored under ``path``.

    A revision replaces a cell's contribution instead of adding to it. To support this, the latest value of every
    shopping cell is stored, and each micro-batch recomputes the totals for the affected groups.
    """

    def __init__(self, spark: SparkSession, star: StarSchema, path: str):
        self._star = star
        base_cells = self._shopping(star.facts).select(
            "fact_id", *CODE_COLUMNS, "trips_yearly"
        )
        self._cells = open_fact_table(
            spark, f"{path}/cells", ["trips_yearly"], base=lambda: base_cells
        )
        self._totals = TripTotals(
            self._cells, f"{path}/totals", [MODE.column, REGION.column]
        )
        self._report = SnapshotTable(spark, f"{path}/report", _REPORT_SCHEMA)

    def start(self, raw_facts: DataFrame, options: StreamOptions) -> StreamingQuery:
        def apply_revisions(batch: DataFrame) -> None:
            shopping_facts = self._shopping(strip_codes(batch))
            self._cells.enqueue(
                prepare_valid_facts(prepare_landed_facts(shopping_facts))
            )
            self._cells.merge_pending(options.merge_every)
            self._refresh()

        return for_each_batch(raw_facts, apply_revisions, options)

    def read(self) -> DataFrame:
        """Return the stored report. Before the first revision, it is built from the initial star schema."""
        if not self._report.versions():
            self._refresh()
        return self._report.read()

    def _shopping(self, facts: DataFrame) -> DataFrame:
        return filter_by_title(facts, self._star, MOTIVE, SHOPPING_KEYWORDS)

    def _refresh(self) -> None:
        self._totals.refresh()
        self._report.replace(
            with_titles(
                self._totals.read(),
                self._star,
                travel_mode=MODE,
                urbanization_level=REGION,
            )
            .groupBy("travel_mode", "urbanization_level")
            .agg(F.sum("n_facts").alias("n_cells"), total("total_trips", "total_trips"))
        )
