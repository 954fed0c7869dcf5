"""DuckDB SQL equivalents of the final output of the jobs in ``streams``."""

from starcube.model import MEASURE_COLUMNS
from starcube.plans.inputs_sql import (
    CODE_COLUMNS_SQL,
    unpivot_codes,
    total,
    with_input_ctes,
)
from starcube.plans.quality_sql import CLEAN_FIGURES
from starcube.plans.reports_sql import FOR_SHOPPING, TITLED_FACTS

STREAM_EXPORT_INGEST = with_input_ctes(f"""
    SELECT region_key, period_key, count(*) AS n_facts, {total("trips_yearly")} AS total_trips
    FROM facts_after_exports GROUP BY ALL""")

STREAM_FACT_UPSERT = with_input_ctes(
    "SELECT * EXCLUDE (ingested_at, source_id), source_id AS source_row_id FROM facts_after_landing"
)

STREAM_DIMENSION_UPSERT = with_input_ctes(
    "SELECT * EXCLUDE (ingested_at, source_id), source_id AS source_row_id FROM members_after_landing"
)

STREAM_CLEAN_ARCHIVE = with_input_ctes(
    f"SELECT row_id, delivery_id, issued_at, fact_id, {CODE_COLUMNS_SQL}, {CLEAN_FIGURES} FROM distinct_facts"
)

_UNREADABLE = " OR ".join(
    f"({name}_text NOT IN ('', '.') AND {name}_number IS NULL)"
    for name in MEASURE_COLUMNS
)
STREAM_QUALITY_WINDOWS = with_input_ctes(f"""
    SELECT to_timestamp(floor(epoch(issued_at) / 86400) * 86400) AS window_start, count(*) AS n_rows,
           count(*) FILTER (WHERE list_count(codes) < 6 OR list_contains(codes, '')) AS n_missing_code,
           count(*) FILTER (WHERE '.' IN ({", ".join(f"{name}_text" for name in MEASURE_COLUMNS)})) AS n_withheld,
           count(*) FILTER (WHERE {_UNREADABLE}) AS n_unreadable,
           count(*) FILTER (WHERE is_oversize) AS n_oversize
    FROM landed_facts GROUP BY ALL""")

STREAM_SHOPPING_TOTALS = with_input_ctes(
    f"""
    WITH fact_mobility AS (FROM facts_after_landing)
    SELECT travel_mode, region AS urbanization_level, count(*) AS n_cells, {total("trips_yearly")} AS total_trips
    FROM {TITLED_FACTS} WHERE {FOR_SHOPPING} AND travel_mode IS NOT NULL AND region IS NOT NULL GROUP BY ALL"""
)

STREAM_FOREIGN_KEY_CHECK = with_input_ctes(f"""
    SELECT row_id, delivery_id, count(*)::INTEGER AS n_unmatched, arg_min(column_name, place) AS first_column
    FROM ({unpivot_codes("distinct_facts")}) ANTI JOIN distinct_members USING (delivery_id, table_name, member_key)
    GROUP BY ALL""")
