"""DuckDB SQL equivalents of the jobs in ``quality``."""

from starcube.model import MEASURE_COLUMNS
from starcube.plans.inputs_sql import (
    CODE_COLUMNS_SQL,
    RUN_TIME,
    unpivot_codes,
    parse_number,
    with_input_ctes,
)

CLEAN_FIGURES = ", ".join(f"{name}_number AS {name}" for name in MEASURE_COLUMNS)

_FIGURE_ROWS = " UNION ALL ".join(
    f"SELECT row_id, delivery_id, '{name}' AS measure, {name}_text AS text, {name}_number AS value, "
    f"{name}_oversize AS oversize FROM distinct_facts"
    for name in MEASURE_COLUMNS
)
_CODE_ROWS = f"""
    SELECT c.*, member_key IS NOT NULL AND listed IS NULL AS is_unknown
    FROM ({unpivot_codes("distinct_facts")}) c
    LEFT JOIN (SELECT DISTINCT delivery_id, table_name, member_key, true AS listed FROM distinct_members)
    USING (delivery_id, table_name, member_key)"""
_UNSTARRED = r"regexp_extract(text, '^([^*]*)\*\*?$', 1)"

TRANSFORM_DIMENSIONS = with_input_ctes(f"""
    SELECT row_id, delivery_id, table_name, member_key, title, description, {RUN_TIME} AS ingested_at
    FROM landed_members""")

TRANSFORM_FACTS = with_input_ctes(
    f"SELECT row_id, fact_id, {CODE_COLUMNS_SQL}, {CLEAN_FIGURES}, {RUN_TIME} AS ingested_at FROM landed_facts"
)

VALIDATE_DIMENSIONS = with_input_ctes("""
    SELECT *, null_keys + null_titles + repeated_keys = 0 AS passed
    FROM (SELECT delivery_id, table_name, count(row_id) AS n_rows,
                 count(row_id) - count(member_key) AS null_keys, count(row_id) - count(title) AS null_titles,
                 count(DISTINCT member_key) FILTER (WHERE times > 1) AS repeated_keys
          FROM (SELECT DISTINCT delivery_id, table_name FROM raw_members, dimension_sections)
          LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY delivery_id, table_name, member_key) AS times
                     FROM distinct_members) USING (delivery_id, table_name)
          GROUP BY ALL)""")

VALIDATE_FACTS = with_input_ctes(f"""
    SELECT *, n_null + n_unknown = 0 AS passed
    FROM (SELECT delivery_id, column_name, count(*) AS n_rows, count(*) - count(member_key) AS n_null,
                 count(*) FILTER (WHERE is_unknown) AS n_unknown
          FROM ({_CODE_ROWS}) GROUP BY ALL)""")

VALIDATE_ALL = with_input_ctes("SELECT * FROM landed_verdicts")

CHECK_STORAGE_LIMITS = with_input_ctes(f"""
    SELECT 'raw_facts' AS source_table, row_id, column_name, delivery_id, 'too_long' AS problem, member_key AS bad_value
    FROM ({unpivot_codes("distinct_facts")}) WHERE length(member_key) > 20
    UNION ALL SELECT 'raw_facts', row_id, measure, delivery_id, 'oversize', text FROM ({_FIGURE_ROWS}) WHERE oversize
    UNION ALL SELECT 'raw_members', row_id, 'member_key', delivery_id, 'too_long', member_key
              FROM distinct_members WHERE length(member_key) > 20
    UNION ALL SELECT 'raw_members', row_id, 'title', delivery_id, 'too_long', title
              FROM distinct_members WHERE length(title) > 255""")

ORPHAN_CODES = with_input_ctes(f"""
    SELECT column_name, member_key AS code, count(*) AS n_rows, count(DISTINCT delivery_id) AS n_deliveries,
           min(issued_at) AS first_seen, max(issued_at) AS last_seen, count(s.title) > 0 AS in_warehouse
    FROM ({_CODE_ROWS}) LEFT JOIN stored_members s USING (table_name, member_key)
    WHERE is_unknown GROUP BY column_name, member_key""")

FACT_DUPLICATE_CELLS = with_input_ctes(f"""
    SELECT delivery_id, fact_id, count(*) AS n_rows,
           count(DISTINCT [{", ".join(f"{name}_number" for name in MEASURE_COLUMNS)}]) AS n_variants,
           last(row_id ORDER BY issued_at, row_id) AS winning_row_id
    FROM distinct_facts WHERE list_count(codes) = 6 GROUP BY ALL HAVING count(*) > 1""")

MEASURE_SYMBOL_PROFILE = with_input_ctes(f"""
    SELECT delivery_id, measure, n_number, n_empty, n_withheld, n_provisional,
           n - n_number - n_empty - n_withheld - n_provisional AS n_junk, min_value, max_value
    FROM (SELECT delivery_id, measure, count(*) AS n, count(value) AS n_number,
                 count(*) FILTER (WHERE coalesce(text, '') = '') AS n_empty,
                 count(*) FILTER (WHERE text = '.') AS n_withheld,
                 count({parse_number(_UNSTARRED)}) AS n_provisional, min(value) AS min_value, max(value) AS max_value
          FROM ({_FIGURE_ROWS}) GROUP BY ALL)""")

# Exact reference values for the two approximate jobs.
EXACT_DISTINCT_CELLS = with_input_ctes(
    """
    SELECT period_key, count(*) AS n_rows, count(DISTINCT codes) AS n_cells, count(DISTINCT region_key) AS n_regions
    FROM landed_facts WHERE list_count(codes) = 6 AND NOT list_contains(codes, '') GROUP BY ALL"""
)

EXACT_CODE_COUNTS = with_input_ctes(
    f"""
    SELECT column_name, member_key AS code, count(*) AS n_rows, count(*) / (SELECT count(*) FROM raw_facts) AS share
    FROM ({unpivot_codes("landed_facts")}) WHERE member_key IS NOT NULL GROUP BY column_name, member_key"""
)
