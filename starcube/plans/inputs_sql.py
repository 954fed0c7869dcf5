"""Shared DuckDB common table expressions (CTEs) for parsing raw values and files.

They share only the model's names with the Spark code, so the two implementations can be cross-checked.
"""

from __future__ import annotations

import re

from starcube.model import (
    CODE_COLUMNS,
    DIMENSIONS,
    FACT_HEADERS,
    MEASURE_COLUMNS,
    MEASURES,
    MEMBER_HEADERS,
)

CODE_COLUMNS_SQL = ", ".join(CODE_COLUMNS)
MEASURE_COLUMNS_SQL = ", ".join(MEASURE_COLUMNS)
RUN_TIME = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def strip(expr: str) -> str:
    whitespace = r"[\t-\r\x1c-\x1f\x85\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def parse_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def contains_any_word(expr: str, *words: str) -> str:
    return "(" + " OR ".join(f"{expr} ILIKE '%{word}%'" for word in words) + ")"


def total(column: str) -> str:
    return f"CAST(sum({column}) AS DECIMAL(22, 2))"


def rounded_mean(column: str) -> str:
    scaled_sum = f"CAST(sum({column}) * 100 AS HUGEINT)"
    count = f"nullif(count({column}), 0)"
    scaled_mean = f"CAST(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {count}) // (2 * {count})) AS BIGINT)"
    return f"CAST({scaled_mean} * 0.01 AS DECIMAL(12, 2))"


def field(header: str) -> str:
    return f"fields[list_position(header, '{header}')]"


def _clean_member_text(expr: str) -> str:
    return f"nullif(nullif(nullif({strip(expr)}, ''), 'nan'), 'None')"


def _clean_facts(source: str) -> str:
    """Build a query that adds cleaned dimension codes, ``fact_id`` and parsed measures to ``source``.

    Each measure gets its stored decimal value plus ``_text``, ``_number`` and ``_oversize`` columns.
    """
    code_exprs = ", ".join(f"{strip(dim.header)} AS {dim.column}" for dim in DIMENSIONS)
    text_exprs = ", ".join(
        f"{strip(measure.header)} AS {measure.column}_text" for measure in MEASURES
    )
    number_exprs = ", ".join(
        f"{parse_number(f'{name}_text')} AS {name}_number" for name in MEASURE_COLUMNS
    )
    decimal_exprs = ", ".join(
        f"CASE WHEN abs({measure.column}_number) < 0.001 THEN CAST(0 AS DECIMAL({measure.precision}, 2)) "
        f"WHEN {measure.column}_number IS NOT NULL THEN TRY_CAST({measure.column}_text AS DECIMAL({measure.precision}, 2)) END "
        f"AS {measure.column}"
        for measure in MEASURES
    )
    overflow_exprs = ", ".join(
        f"{name}_number IS NOT NULL AND {name} IS NULL AS {name}_oversize"
        for name in MEASURE_COLUMNS
    )
    return f"""
        SELECT *, {" OR ".join(f"{name}_oversize" for name in MEASURE_COLUMNS)} AS is_oversize,
               md5(array_to_string([coalesce(code, 'nan') FOR code IN codes], '|')) AS fact_id
        FROM (SELECT *, {overflow_exprs}, [{CODE_COLUMNS_SQL}] AS codes
              FROM (SELECT *, {decimal_exprs} FROM (SELECT *, {number_exprs} FROM (SELECT *, {code_exprs}, {text_exprs} FROM {source}))))"""


def _validate_deliveries(delivery_ids_query: str, members: str, facts: str) -> str:
    return f"""
        SELECT delivery_id,
               CASE WHEN delivery_id IN (SELECT delivery_id FROM {members} GROUP BY delivery_id, table_name, member_key
                                         HAVING member_key IS NULL OR count(*) > 1 OR count(title) = 0)
                    THEN 'dimensions'
                    WHEN delivery_id IN (SELECT delivery_id FROM ({unpivot_codes(facts)})
                                         ANTI JOIN {members} USING (delivery_id, table_name, member_key))
                    THEN 'facts'
                    WHEN delivery_id IN (SELECT delivery_id FROM {facts} WHERE is_oversize UNION ALL
                                         SELECT delivery_id FROM {members}
                                         WHERE length(member_key) > 20 OR length(title) > 255)
                    THEN 'storage' ELSE 'passed' END AS verdict,
               (SELECT count(*) FROM {members} m WHERE m.delivery_id = d.delivery_id) AS member_rows,
               (SELECT count(*) FROM {facts} f WHERE f.delivery_id = d.delivery_id) AS fact_rows
        FROM ({delivery_ids_query}) d"""


def unpivot_codes(facts: str) -> str:
    """Build a query that unpivots each fact into six rows, one per dimension code.

    Adds the columns ``place``, ``table_name``, ``column_name`` and ``member_key``.
    """
    return " UNION ALL ".join(
        f"SELECT *, {index} AS place, '{dim.table}' AS table_name, '{dim.column}' AS column_name, "
        f"{dim.column} AS member_key FROM {facts}"
        for index, dim in enumerate(DIMENSIONS)
    )


def upserted_facts(source: str) -> str:
    key_exprs = ", ".join(
        f"coalesce(s.{code}, d.{code}) AS {code}" for code in CODE_COLUMNS
    )
    measure_exprs = ", ".join(
        f"if(d.source_id IS NULL, s.{name}, d.{name}) AS {name}"
        for name in MEASURE_COLUMNS
    )
    return f"""
        SELECT fact_id, {key_exprs}, {measure_exprs},
               if(d.source_id IS NULL, s.ingested_at, {RUN_TIME}) AS ingested_at, d.source_id
        FROM fact_mobility s FULL JOIN ({select_latest_records(source, "fact_id")}) d USING (fact_id)"""


def upserted_members(source: str) -> str:
    return f"""
        SELECT table_name, member_key, title, description, {RUN_TIME} AS ingested_at, source_id
        FROM ({select_latest_records(source, "table_name, member_key")})
        UNION ALL SELECT *, NULL FROM stored_members ANTI JOIN {source} USING (table_name, member_key)"""


def select_latest_records(source: str, keys: str) -> str:
    window_spec = (
        f"PARTITION BY {keys} ORDER BY issued_at DESC, source_id DESC, record_no DESC"
    )
    return f"SELECT * FROM {source} QUALIFY row_number() OVER ({window_spec}) = 1"


_SECTION_VALUES = ", ".join(f"('{dim.header}', '{dim.table}')" for dim in DIMENSIONS)
_EXPORT_ORDER = (
    "export_id, export_id AS delivery_id, issued_at, export_id AS source_id, record_no"
)

# Listed in dependency order: each CTE may reference earlier ones.
_SHARED_CTES = {
    "dimension_sections": f"SELECT * FROM (VALUES {_SECTION_VALUES}) t(section_name, table_name)",
    "stored_members": " UNION ALL ".join(
        f"SELECT '{dim.table}' AS table_name, * FROM {dim.table}" for dim in DIMENSIONS
    ),
    "landed_facts": _clean_facts(
        "(SELECT *, row_id AS source_id, 0 AS record_no FROM raw_facts)"
    ),
    "distinct_facts": "SELECT DISTINCT ON (row_id) * FROM landed_facts",
    "usable_facts": f"""
        SELECT * FROM distinct_facts
        WHERE NOT is_oversize AND {" AND ".join(f"length({code}) BETWEEN 1 AND 20" for code in CODE_COLUMNS)}""",
    "landed_members": f"""
        SELECT row_id, delivery_id, issued_at, row_id AS source_id, 0 AS record_no, table_name,
               {", ".join(f"{_clean_member_text(name)} AS {name}" for name in MEMBER_HEADERS.values())}
        FROM raw_members JOIN dimension_sections USING (section_name)""",
    "distinct_members": "SELECT DISTINCT * FROM landed_members",
    "usable_members": "SELECT * FROM distinct_members WHERE length(member_key) <= 20 AND length(title) <= 255",
    "landed_verdicts": _validate_deliveries(
        "SELECT delivery_id FROM raw_facts UNION SELECT delivery_id FROM raw_members",
        "distinct_members",
        "distinct_facts",
    ),
    "facts_after_landing": upserted_facts("usable_facts"),
    "members_after_landing": upserted_members("usable_members"),
    "file_lines": r"""
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT export_id, kind, sep, regexp_split_to_array(regexp_replace(text, '^\x{feff}', ''), '\r\n|\r|\n')
                     AS lines
              FROM (SELECT export_id, 'facts' AS kind, coalesce(field_sep, ';') AS sep, facts_text AS text
                    FROM export_files
                    UNION ALL SELECT export_id, 'metadata', ';', metadata_text FROM export_files))""",
    "file_records": """
        SELECT export_id, kind, sep, seq, string_agg(line, chr(10) ORDER BY line_no) AS record
        FROM (SELECT *, count(*) FILTER (WHERE coalesce(quotes_before, 0) % 2 = 0)
                        OVER (PARTITION BY export_id, kind ORDER BY line_no) AS seq
              FROM (SELECT *, sum(length(line) - length(replace(line, '"', '')))
                              OVER (PARTITION BY export_id, kind ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS quotes_before
                    FROM file_lines))
        GROUP BY ALL HAVING trim(record, ' ') <> ''""",
    "file_rows": """
        SELECT *, count(*) FILTER (WHERE marker IS NULL)
                  OVER (PARTITION BY export_id, kind, section_no ORDER BY seq) - 1 AS record_no
        FROM (SELECT *, count(marker) OVER (PARTITION BY export_id, kind ORDER BY seq) AS section_no
              FROM (SELECT export_id, kind, seq,
                           if(kind = 'metadata', nullif(regexp_extract(record, '^ *"([^"]+)" *$', 1), ''), NULL)
                               AS marker,
                           [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
                            FOR f IN regexp_extract_all(
                                record || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)[' || sep || ']', 1)] AS fields
                    FROM file_records))""",
    "file_tables": """
        SELECT export_id, kind, section_no, section_name, coalesce(header, []) AS header, n_rows,
               CASE WHEN section_no > min(section_no) OVER (PARTITION BY export_id, kind, section_name) THEN 'repeat'
                    WHEN header IS NULL OR widest > len(header) THEN 'broken' ELSE 'ok' END AS status
        FROM (SELECT export_id, kind, section_no, max(marker) AS section_name,
                     any_value(fields) FILTER (WHERE record_no = 0) AS header,
                     count(*) FILTER (WHERE record_no > 0) AS n_rows, max(len(fields)) AS widest
              FROM file_rows WHERE kind = 'facts' OR section_no > 0 GROUP BY ALL)""",
    "readable_records": """
        SELECT t.*, issued_at, record_no, fields
        FROM file_tables t JOIN file_rows USING (export_id, kind, section_no) JOIN export_files USING (export_id)
        WHERE status = 'ok' AND record_no > 0""",
    "exported_facts": _clean_facts(f"""(
        SELECT {_EXPORT_ORDER}, header, fields, {", ".join(f"{field(h)} AS {h.lower()}" for h in FACT_HEADERS)},
               list_has_all(header, {[dim.header for dim in DIMENSIONS]}) AS has_code_columns
        FROM readable_records WHERE kind = 'facts')"""),
    "exported_members": f"""
        SELECT {_EXPORT_ORDER}, table_name,
               {", ".join(f"{_clean_member_text(field(header))} AS {name}" for header, name in MEMBER_HEADERS.items())}
        FROM readable_records JOIN dimension_sections USING (section_name)""",
    "well_laid_out": f"""
        SELECT export_id AS delivery_id FROM file_tables
        WHERE status = 'ok' AND if(kind = 'facts', list_has_all(header, {list(FACT_HEADERS)}),
                                   section_name IN (SELECT section_name FROM dimension_sections)
                                   AND list_has_all(header, {list(MEMBER_HEADERS)}))
        GROUP BY ALL HAVING count(*) = 7""",
    "loaded_exports": f"""
        SELECT * FROM ({_validate_deliveries("FROM well_laid_out", "exported_members", "exported_facts")})
        WHERE verdict = 'passed'""",
    "loaded_facts": "SELECT * FROM exported_facts SEMI JOIN loaded_exports USING (delivery_id)",
    "loaded_members": "SELECT * FROM exported_members SEMI JOIN loaded_exports USING (delivery_id)",
    "facts_after_exports": upserted_facts("loaded_facts"),
    "members_after_exports": upserted_members("loaded_members"),
}


def with_input_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on, directly or transitively."""
    required_ctes: list[str] = []
    for name, definition in reversed(_SHARED_CTES.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *required_ctes])):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({definition})")
    return f"WITH {', '.join(required_ctes)} SELECT * FROM ({query})"
