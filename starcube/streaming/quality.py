"""Streaming data quality checks on raw facts and dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcube.etl import cleaning
from starcube.etl.deliveries import prepare_landed_members
from starcube.etl.validation import unpivot_codes
from starcube.functions.figures import WITHHELD_SYMBOL
from starcube.functions.text import any_of, string_array_literal
from starcube.model import CODE_COLUMNS, DIMENSION_TABLES, MEASURE_COLUMNS
from starcube.operators.reshape import union_all
from starcube.operators.tuning import spread
from starcube.scratch import materialize_lookup, materialize
from starcube.sinks.versions import AppendTable, SnapshotTable
from starcube.streaming.runner import StreamOptions, for_each_batch

_MEMBER_JOIN_KEYS = ["delivery_id", "table_name", "code"]


def daily_quality(raw_facts: DataFrame) -> DataFrame:
    """Count all rows and rows failing each check per UTC day of ``issued_at``. Supports batch and streaming input."""
    symbols = [F.col(f"{measure}_symbol") for measure in MEASURE_COLUMNS]
    return (
        cleaning.parse_with_symbols(raw_facts)
        .groupBy(F.window("issued_at", "1 day")["start"].alias("window_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~cleaning.has_all_codes()).alias("n_missing_code"),
            F.count_if(any_of(symbol == WITHHELD_SYMBOL for symbol in symbols)).alias(
                "n_withheld"
            ),
            F.count_if(
                any_of(~symbol.isin("", WITHHELD_SYMBOL) for symbol in symbols)
            ).alias("n_unreadable"),
            F.count_if("is_oversize").alias("n_oversize"),
        )
    )


def open_daily_quality_table(spark: SparkSession, path: str) -> SnapshotTable:
    metrics = ("n_rows", "n_missing_code", "n_withheld", "n_unreadable", "n_oversize")
    return SnapshotTable(
        spark,
        path,
        ", ".join(["window_start timestamp", *(f"{name} bigint" for name in metrics)]),
    )


def monitor_quality(
    raw_facts: DataFrame, table: SnapshotTable, options: StreamOptions
) -> StreamingQuery:
    """Stream ``daily_quality`` to ``table``. State is one row per day, so no watermark is needed; late rows count."""
    return for_each_batch(
        daily_quality(raw_facts), table.replace, options, output_mode="complete"
    )


class StreamingForeignKeyValidator:
    """Buffers facts until all six of their codes match members of the same delivery, regardless of arrival order.

    Either side can arrive arbitrarily late, so state is stored in tables under ``path`` rather than in join state:
    ``listed`` holds the members seen so far, ``waiting`` the codes that were unmatched when their fact arrived, and
    ``released`` the validated facts. Each micro-batch only appends to them, and reads the rows for its own deliveries.
    """

    def __init__(self, spark: SparkSession, path: str):
        member_schema = "delivery_id bigint, table_name string, code string"
        self.listed = AppendTable(spark, f"{path}/listed", member_schema)
        self.waiting = AppendTable(
            spark, f"{path}/waiting", f"row_id bigint, {member_schema}"
        )
        self.released = AppendTable(
            spark, f"{path}/released", "row_id bigint, delivery_id bigint"
        )

    def start(
        self, raw_facts: DataFrame, raw_members: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        facts = cleaning.rename_fact_columns(raw_facts).select(
            "row_id", "delivery_id", *CODE_COLUMNS
        )
        members = prepare_landed_members(raw_members).selectExpr(
            "row_id", "delivery_id", "table_name", "member_key AS code"
        )
        return for_each_batch(union_all([facts, members]), self._match, options)

    def waiting_facts(self) -> DataFrame:
        """Return the pending facts with their unmatched code count and first unmatched column."""
        position = F.array_position(
            string_array_literal(DIMENSION_TABLES), F.col("table_name")
        ).cast("int")
        return (
            _find_unmatched_codes(self.waiting.read(), self.listed.read())
            .groupBy("row_id", "delivery_id")
            .agg(
                F.count("*").cast("int").alias("n_unmatched"),
                F.element_at(string_array_literal(CODE_COLUMNS), F.min(position)).alias(
                    "first_column"
                ),
            )
        )

    def _match(self, batch: DataFrame) -> None:
        members = materialize(
            batch.where("code IS NOT NULL").select(*_MEMBER_JOIN_KEYS).distinct(),
            "members",
        )
        self.listed.append(members)
        incoming_facts = batch.where("table_name IS NULL").select(
            "row_id", "delivery_id", *CODE_COLUMNS
        )
        # Replace null codes with empty strings so they work as join keys. No member key is empty, so they stay pending.
        facts = materialize(
            cleaning.strip_codes(spread(incoming_facts).fillna("", CODE_COLUMNS)),
            "facts",
        )

        deliveries = materialize_lookup(
            members.select("delivery_id").union(facts.select("delivery_id")).distinct()
        )
        in_range = F.col("delivery_id").between(
            *deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        )
        pending = (
            self.waiting.read()
            .where(in_range)
            .join(deliveries, "delivery_id", "left_semi")
        )
        codes = union_all(
            [pending, unpivot_codes(facts, "row_id", "delivery_id", "true AS is_new")]
        )
        unmatched = materialize(
            _find_unmatched_codes(codes, self.listed.read().where(in_range)), "waiting"
        )

        self.waiting.append(unmatched.where("is_new"))
        candidates = (
            pending.select("row_id", "delivery_id")
            .union(facts.select("row_id", "delivery_id"))
            .distinct()
        )
        self.released.append_new(
            candidates.join(unmatched, "row_id", "left_anti"), "row_id"
        )


def _find_unmatched_codes(codes: DataFrame, members: DataFrame) -> DataFrame:
    """Return distinct ``codes`` rows with no match in ``members``. Only the few unmatched keys are joined back."""
    unmatched_keys = materialize_lookup(
        codes.select(*_MEMBER_JOIN_KEYS)
        .distinct()
        .join(members, _MEMBER_JOIN_KEYS, "left_anti"),
        "unlisted",
    )
    return codes.join(unmatched_keys, _MEMBER_JOIN_KEYS, "left_semi").distinct()
