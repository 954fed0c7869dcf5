"""DuckDB SQL equivalents of the jobs in ``loads``."""

from starcube.model import (
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT_HEADERS,
    MEASURE_COLUMNS,
    MEASURES,
    STAR_SCHEMAS,
)
from starcube.plans import reports_sql
from starcube.plans.inputs_sql import (
    CODE_COLUMNS_SQL,
    MEASURE_COLUMNS_SQL,
    unpivot_codes,
    select_latest_records,
    strip,
    total,
    upserted_facts,
    upserted_members,
    with_input_ctes,
)

ETL_RUN = with_input_ctes("""
    SELECT export_id, if(verdict IS NULL, 'rejected', 'loaded') AS status,
           coalesce(member_rows, 0) AS dimension_rows, coalesce(fact_rows, 0) AS fact_rows
    FROM export_files LEFT JOIN loaded_exports ON delivery_id = export_id""")

ETL_RESTART = with_input_ctes("SELECT * EXCLUDE (source_id) FROM facts_after_exports")

STAR_SCHEMA_CREATE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column.name}' AS column_name, '{column.dataType.simpleString()}' AS data_type, "
    f"count(*) AS n_rows, count({column.name}) AS n_filled FROM {table}"
    for table, schema in STAR_SCHEMAS.items()
    for column in schema
)

WAREHOUSE_REBUILD = with_input_ctes(f"""
    WITH cells AS (SELECT DISTINCT ON (fact_id) fact_id, {CODE_COLUMNS_SQL} FROM loaded_facts)
    SELECT table_name, member_key, title, description, count(fact_id) AS n_facts
    FROM ({select_latest_records("loaded_members", "table_name, member_key")})
    LEFT JOIN ({unpivot_codes("cells")}) USING (table_name, member_key) GROUP BY ALL""")


def _all_reports_sql(facts: str, members: str) -> str:
    dimension_ctes = ", ".join(
        f"{table} AS (FROM members WHERE table_name = '{table}')"
        for table in DIMENSION_TABLES
    )
    return with_input_ctes(
        f"""
        WITH facts AS ({facts}), members AS ({members})
        FROM (WITH fact_mobility AS (FROM facts), {dimension_ctes}
              SELECT 'q1' AS report, travel_mode AS label_1, urbanization_level AS label_2, '' AS label_3,
                     '' AS label_4, total_trips AS amount FROM ({reports_sql.SHOPPING_TRIPS})
              UNION ALL SELECT 'q2', * FROM ({reports_sql.WEST_BIKE_KM})
              UNION ALL SELECT 'q3', travel_reason, '', '', '', total_trips FROM ({reports_sql.RARE_MOTIVES})
              UNION ALL SELECT 'q4', year, '', '', '', avg_trips FROM ({reports_sql.EDUCATION_AVG_TRIPS}))"""
    )


LOAD_AND_REPORT = _all_reports_sql(
    "FROM facts_after_exports", "FROM members_after_exports"
)


def _valid_before_april_sql(kind: str) -> str:
    return f"""(
        FROM (FROM distinct_{kind} SEMI JOIN (FROM landed_verdicts WHERE verdict = 'passed') USING (delivery_id)
              UNION ALL BY NAME FROM loaded_{kind})
        WHERE issued_at < greatest(TIMESTAMPTZ '2024-04-01 00:00:00+00', (SELECT max(ingested_at) FROM fact_mobility),
                                   (SELECT max(ingested_at) FROM stored_members)))"""


REPORTS_AS_OF = _all_reports_sql(
    upserted_facts(_valid_before_april_sql("facts")),
    upserted_members(_valid_before_april_sql("members")),
)

LANDED_DELIVERY_LOAD = with_input_ctes("""
    WITH submitted AS (
             FROM (SELECT delivery_id, table_name, member_key AS id FROM distinct_members
                   UNION ALL SELECT delivery_id, 'fact_mobility', fact_id FROM distinct_facts)
             WHERE delivery_id IN (SELECT delivery_id FROM landed_verdicts WHERE verdict = 'passed')),
         kept AS (SELECT table_name, member_key AS id FROM stored_members
                  UNION ALL SELECT 'fact_mobility', fact_id FROM fact_mobility)
    SELECT table_name, count(delivery_id) AS rows_submitted,
           count(DISTINCT id) FILTER (WHERE NOT was_stored) AS rows_inserted,
           count(DISTINCT id) FILTER (WHERE was_stored AND delivery_id IS NOT NULL) AS rows_updated,
           count(DISTINCT id) AS rows_after
    FROM (SELECT table_name FROM dimension_sections UNION ALL SELECT 'fact_mobility')
    LEFT JOIN (SELECT table_name, id, delivery_id, kept.id IS NOT NULL AS was_stored
               FROM submitted FULL JOIN kept USING (table_name, id)) USING (table_name)
    GROUP BY table_name""")

UPSERT_DIMENSIONS = with_input_ctes(
    "SELECT * EXCLUDE (source_id) FROM members_after_landing"
)

UPSERT_FACTS = with_input_ctes("SELECT * EXCLUDE (source_id) FROM facts_after_landing")

UPSERT_KEYED = with_input_ctes("""
    SELECT member_key, last(title ORDER BY place) AS title, first(description ORDER BY place) AS description,
           first(ingested_at ORDER BY place) AS ingested_at
    FROM (SELECT *, 0 AS place FROM dim_regions
          UNION ALL SELECT member_key, title, description, issued_at, row_number() OVER (ORDER BY issued_at, row_id)
                    FROM distinct_members WHERE table_name = 'dim_regions' AND member_key IS NOT NULL)
    GROUP BY member_key""")

DATABASE_UPSERT = with_input_ctes(f"""
    SELECT period_key, count(*) AS n_facts, count(source_id) AS n_delivered, {total("trips_yearly")} AS total_trips,
           {total("distance_yearly")} AS total_km, {total("time_yearly")} AS total_hours
    FROM facts_after_landing GROUP BY period_key""")

_FAULTS = [
    *(("null_code", dim, f"{dim.column} IS NULL") for dim in DIMENSIONS),
    *(
        (
            "unknown_code",
            dim,
            f"{dim.column} NOT IN (SELECT member_key FROM members_after_landing WHERE table_name = '{dim.table}')",
        )
        for dim in DIMENSIONS
    ),
    *(("oversize", measure, f"{measure.column}_oversize") for measure in MEASURES),
]
_FIRST_FAULT = " ".join(
    f"WHEN {condition} THEN ['{reason}', '{field.column}', {field.header}]"
    for reason, field, condition in _FAULTS
)
QUARANTINE_LOAD = with_input_ctes(
    f"""
    SELECT row_id, delivery_id, fault[1] AS reason, fault[2] AS column_name, fault[3] AS raw_value
    FROM (SELECT row_id, delivery_id, CASE {_FIRST_FAULT} END AS fault FROM distinct_facts) WHERE fault IS NOT NULL"""
)

SCHEMA_EVOLUTION_LOAD = with_input_ctes(f"""
    WITH attributes AS (
        FROM (SELECT *, unnest(list_distinct(header)) AS attribute_name FROM exported_facts
              WHERE list_count(codes) = 6 AND NOT list_contains(codes, ''))
        WHERE attribute_name NOT IN {("ID", *FACT_HEADERS)})
    SELECT fact_id, attribute_name,
           nullif({strip("fields[list_position(header, attribute_name)]")}, '') AS attribute_value, export_id
    FROM ({select_latest_records("attributes", "fact_id, attribute_name")})""")

REPORT_INCREMENTAL_REFRESH = with_input_ctes(
    f"""
    SELECT a.travel_motive_key, a.travel_mode_key, a.region_key, count(*) AS n_facts,
           {total("b.trips_yearly")} AS trips_before, {total("a.trips_yearly")} AS trips_after
    FROM facts_after_landing a LEFT JOIN fact_mobility b USING (fact_id) GROUP BY ALL"""
)

_N_CHANGED = " + ".join(
    f"(d.{name} IS DISTINCT FROM s.{name})::INTEGER" for name in MEASURE_COLUMNS
)
FACT_CHANGE_FEED = with_input_ctes(
    f"""
    SELECT fact_id,
           CASE WHEN s.fact_id IS NULL THEN 'insert' WHEN {_N_CHANGED} > 0 THEN 'update' ELSE 'unchanged' END
               AS change_type,
           if(s.fact_id IS NULL, NULL, {_N_CHANGED}) AS n_changed,
           s.trips_yearly AS old_trips, d.trips_yearly AS new_trips
    FROM ({select_latest_records("usable_facts", "fact_id")}) d LEFT JOIN fact_mobility s USING (fact_id)"""
)


def _version_history_sql(
    stored_table: str, incoming_table: str, keys: str, tracked_columns: str
) -> str:
    window_spec = f"(PARTITION BY {keys} ORDER BY is_delivered, valid_from, row_id)"
    return with_input_ctes(
        f"""
        SELECT {keys}, (row_number() OVER {window_spec})::INTEGER AS version_no, {tracked_columns},
               valid_from, lead(valid_from) OVER {window_spec} AS valid_to
        FROM (FROM (SELECT {keys}, {tracked_columns}, ingested_at AS valid_from, 0 AS row_id, false AS is_delivered
                    FROM {stored_table}
                    UNION ALL SELECT {keys}, {tracked_columns}, issued_at, row_id, true FROM {incoming_table})
              QUALIFY [{tracked_columns}] IS DISTINCT FROM lag([{tracked_columns}]) OVER {window_spec})"""
    )


FACT_REVISION_HISTORY = _version_history_sql(
    "fact_mobility", "usable_facts", "fact_id", MEASURE_COLUMNS_SQL
)

DIMENSION_HISTORY = _version_history_sql(
    "stored_members", "usable_members", "table_name, member_key", "title, description"
)

_OLD_AND_NEW = " UNION ALL ".join(
    f"SELECT b.period_key, '{name}' AS measure, a.{name} AS old, b.{name} AS new "
    "FROM statements a JOIN statements b USING (fact_id) WHERE b.place = a.place + 1"
    for name in MEASURE_COLUMNS
)
REVISION_ANALYSIS = with_input_ctes(f"""
    WITH statements AS (
        SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY issued_at NULLS FIRST, row_id) AS place
        FROM (FROM fact_mobility UNION ALL BY NAME FROM ({select_latest_records("usable_facts", "fact_id, delivery_id")})))
    SELECT period_key, measure, count(*) AS n_restated, count(*) FILTER (WHERE old <> new) AS n_revised,
           count(new) FILTER (WHERE old IS NULL) AS n_filled, count(old) FILTER (WHERE new IS NULL) AS n_withdrawn,
           avg(new - old) FILTER (WHERE old <> new) AS mean_revision,
           avg(abs(new - old)) FILTER (WHERE old <> new) AS mean_absolute_revision
    FROM ({_OLD_AND_NEW}) GROUP BY ALL""")

_FALLBACKS = ", ".join(
    f"if(k.row_id IS NULL, s.{name}, k.{name}) AS {name}" for name in MEASURE_COLUMNS
)
DELIVERY_RETRACTION = with_input_ctes(f"""
    WITH retracted AS (SELECT delivery_id FROM landed_verdicts WHERE verdict <> 'passed')
    SELECT fact_id, w.delivery_id AS retracted_delivery_id,
           if(k.row_id IS NULL AND s.fact_id IS NULL, 'deleted', 'restored') AS action,
           k.row_id AS source_row_id, {_FALLBACKS}
    FROM (FROM ({select_latest_records("usable_facts", "fact_id")}) SEMI JOIN retracted USING (delivery_id)) w
    LEFT JOIN ({select_latest_records("(FROM usable_facts ANTI JOIN retracted USING (delivery_id))", "fact_id")}) k USING (fact_id)
    LEFT JOIN fact_mobility s USING (fact_id)""")

_COMBINED = ", ".join(
    f"CASE WHEN count(*) = 1 OR (margin_key = 'EST' AND count({measure.column}) = count(*)) "
    f"THEN TRY_CAST(sum({measure.column}) AS DECIMAL({measure.precision}, 2)) END AS {measure.column}"
    for measure in MEASURES
)
DIMENSION_RECODE = f"""
    SELECT md5(concat_ws('|', {CODE_COLUMNS_SQL})) AS fact_id, {CODE_COLUMNS_SQL}, {_COMBINED}, count(*) AS n_sources
    FROM (SELECT * REPLACE (if(travel_motive_key = '0320', '0310', travel_motive_key) AS travel_motive_key,
                            if(travel_mode_key IN ('V11', 'V12'), 'V10', travel_mode_key) AS travel_mode_key)
          FROM fact_mobility)
    GROUP BY {CODE_COLUMNS_SQL}"""
