"""DuckDB reference queries for the jobs in ``files``."""

from starcube.model import FACT_HEADERS, MEASURE_COLUMNS, MEMBER_HEADERS
from starcube.plans.inputs_sql import (
    CODE_COLUMNS_SQL,
    unpivot_codes,
    field,
    parse_number,
    strip,
    with_input_ctes,
)


def _text(header: str) -> str:
    return f"nullif({strip(field(header))}, '')"


EXTRACT_SUMMARY = with_input_ctes("""
    SELECT export_id,
           if(has_metadata, count(*) FILTER (WHERE kind = 'metadata' AND status = 'ok'), NULL) AS n_sections,
           if(has_metadata, count(*) FILTER (WHERE kind = 'metadata' AND status = 'broken'), NULL) AS n_broken_sections,
           if(has_metadata, coalesce(sum(n_rows) FILTER (WHERE table_name IS NOT NULL AND status = 'ok'), 0), NULL)
               ::BIGINT AS member_rows,
           max(n_rows) FILTER (WHERE kind = 'facts' AND status = 'ok') AS fact_rows
    FROM (SELECT export_id, metadata_text IS NOT NULL AS has_metadata FROM export_files)
    LEFT JOIN file_tables USING (export_id) LEFT JOIN dimension_sections USING (section_name)
    GROUP BY export_id, has_metadata""")

CSV_SCAN = with_input_ctes(
    f"SELECT export_id, record_no, {', '.join(FACT_HEADERS).lower()} FROM exported_facts"
)

CSV_INFER_TYPES = with_input_ctes(f"""
    SELECT export_id, column_no::INTEGER AS column_no, column_name,
           CASE WHEN count(value) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) THEN 'long'
                WHEN count({parse_number("value")}) = count(value) THEN 'double' ELSE 'string' END AS inferred_type,
           count(record_no) - count(value) AS n_null
    FROM (SELECT c.*, record_no, {strip("fields[column_no]")} AS value
          FROM (SELECT export_id, kind, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no
                FROM file_tables WHERE kind = 'facts' AND status = 'ok') c
          LEFT JOIN readable_records USING (export_id, kind))
    GROUP BY export_id, column_no, column_name""")

FACT_FILES_CONFORM = with_input_ctes(f"""
    SELECT export_id, record_no, fact_id, {CODE_COLUMNS_SQL}, {", ".join(f"{name}_number AS {name}" for name in MEASURE_COLUMNS)}
    FROM exported_facts WHERE has_code_columns""")

SECTION_SPLIT = with_input_ctes("""
    SELECT export_id, section_no::INTEGER AS section_no, section_name, len(header)::INTEGER AS n_columns, n_rows, status
    FROM file_tables WHERE kind = 'metadata'""")

SECTION_TABLES = with_input_ctes(
    """
    SELECT export_id, section_name, record_no, column_no::INTEGER AS column_no,
           header[column_no] AS column_name, fields[column_no] AS field_text
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM readable_records WHERE kind = 'metadata')"""
)

DIMENSION_EXTRACT = with_input_ctes(
    "SELECT export_id, table_name, record_no, member_key, title, description FROM exported_members"
)

CHECK_REQUIRED_COLUMNS = with_input_ctes(f"""
    WITH standard AS (SELECT table_name, unnest({list(MEMBER_HEADERS)}) AS column_name FROM dimension_sections
                      UNION ALL SELECT 'fact_mobility', unnest({list(FACT_HEADERS)})),
         expected AS (SELECT export_id, table_name, column_name FROM export_files, standard),
         found AS (SELECT export_id, if(kind = 'facts', 'fact_mobility', table_name) AS table_name,
                          unnest(header) AS column_name
                   FROM file_tables LEFT JOIN dimension_sections USING (section_name) WHERE status <> 'repeat')
    SELECT *, 'missing' AS issue FROM (FROM expected EXCEPT FROM found)
    UNION ALL SELECT *, 'extra' FROM (FROM found EXCEPT FROM expected)
    WHERE table_name IS NOT NULL AND column_name IS NOT NULL""")

EXPORT_FAULTS = with_input_ctes(f"""
    WITH expected AS (SELECT export_id, section_name, table_name, {list(MEMBER_HEADERS)} AS names, true AS may_be_absent
                      FROM export_files, dimension_sections
                      UNION ALL SELECT export_id, '', 'fact_mobility', {list(FACT_HEADERS)}, facts_text IS NULL
                      FROM export_files),
         found AS (SELECT export_id, coalesce(section_name, '') AS section_name, status, header
                   FROM file_tables WHERE status <> 'repeat'),
         in_layout AS (
             SELECT export_id, table_name, 'layout' AS stage,
                    CASE WHEN status IS NULL AND may_be_absent THEN 'absent'
                         WHEN status IS DISTINCT FROM 'ok' THEN 'broken'
                         WHEN NOT list_has_all(header, names) THEN 'missing_columns' END AS fault
             FROM expected LEFT JOIN found USING (export_id, section_name)),
         in_content AS (
             SELECT export_id, table_name, 'dimensions',
                    unnest([if(member_key IS NULL, 'null_keys', NULL), if(title IS NULL, 'null_titles', NULL)])
             FROM exported_members
             UNION ALL SELECT export_id, table_name, 'dimensions', 'repeated_keys' FROM exported_members
                       GROUP BY export_id, table_name, member_key HAVING count(member_key) > 1
             UNION ALL SELECT export_id, table_name, 'facts', if(member_key IS NULL, 'null_codes', 'unknown_codes')
                       FROM ({unpivot_codes("exported_facts")})
                       ANTI JOIN exported_members USING (export_id, table_name, member_key)
             UNION ALL SELECT export_id, table_name, 'storage', unnest([if(length(member_key) > 20, 'long_keys', NULL),
                                                                        if(length(title) > 255, 'long_titles', NULL)])
                       FROM exported_members
             UNION ALL SELECT export_id, 'fact_mobility', 'storage', 'oversize_figures'
                       FROM exported_facts WHERE is_oversize)
    SELECT export_id, table_name, fault, stage, count(*) AS n_faults
    FROM (FROM in_layout UNION ALL FROM in_content WHERE export_id IN (FROM well_laid_out))
    WHERE fault IS NOT NULL GROUP BY ALL""")

DATASET_CATALOG = with_input_ctes(
    rf"""
    SELECT dataset_id, count(*) OVER (PARTITION BY dataset_id) AS n_exports, export_id AS latest_export_id,
           {_text("Title")} AS title, {_text("Frequency")} AS frequency,
           if(regexp_full_match(modified, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d'),
              try_strptime(modified || '+00', '%Y-%m-%dT%H:%M:%S%z'), NULL) AS modified_at
    FROM (SELECT *, {_text("Identifier")} AS dataset_id, {_text("Modified")} AS modified
          FROM readable_records WHERE section_name = 'TableInfos' AND record_no = 1)
    WHERE dataset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY issued_at DESC, export_id DESC) = 1"""
)

MEASURE_CATALOG = with_input_ctes(f"""
    WITH properties AS (
        SELECT export_id, record_no, {_text("ID")} AS id, {_text("ParentID")} AS parent_id, {_text("Type")} AS role,
               {_text("Key")} AS measure_key, {_text("Title")} AS title, {_text("Datatype")} AS data_type,
               {_text("Unit")} AS unit, {_text("Decimals")} AS decimals
        FROM readable_records WHERE section_name = 'DataProperties')
    SELECT export_id, record_no, measure_key, title, data_type, unit,
           if(regexp_full_match(decimals, '[0-9]{{1,9}}'), TRY_CAST(decimals AS INTEGER), NULL) AS n_decimals,
           (SELECT g.title FROM properties g
            WHERE g.export_id = p.export_id AND g.role = 'TopicGroup' AND g.id = p.parent_id
            ORDER BY g.record_no LIMIT 1) AS group_title
    FROM properties p WHERE role = 'Topic'""")
