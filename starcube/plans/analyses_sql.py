"""DuckDB reference queries for the jobs in ``analyses``."""

from starcube.model import DIMENSIONS
from starcube.plans.inputs_sql import (
    CODE_COLUMNS_SQL,
    MEASURE_COLUMNS_SQL,
    rounded_mean,
    strip,
)

_SERIES = "travel_motive_key, population_key, travel_mode_key, region_key"
_PEERS = "travel_motive_key, population_key, travel_mode_key, period_key"
_ESTIMATES = "(FROM fact_mobility WHERE margin_key = 'EST')"
_YEARLY = """(SELECT *, TRY_CAST(period_key[2:] AS INTEGER) AS year FROM fact_mobility
              WHERE regexp_full_match(period_key, 'Y[0-9]{4}'))"""

SEGMENT_RANKING = f"""
    SELECT *, rank() OVER (PARTITION BY travel_mode_key ORDER BY mean_km DESC) AS km_rank
    FROM (SELECT travel_mode_key, population_key, region_key, count(*) AS n_periods,
                 {rounded_mean("distance_yearly")} AS mean_km
          FROM {_ESTIMATES} WHERE travel_motive_key = '0000' AND distance_yearly IS NOT NULL GROUP BY ALL)"""

TOP_MOTIVES_PER_SEGMENT = f"""
    SELECT population_key, region_key, period_key,
           row_number() OVER (PARTITION BY population_key, region_key, period_key
                              ORDER BY trips_yearly DESC, travel_motive_key)::INTEGER AS place,
           travel_motive_key, title AS travel_motive, trips_yearly
    FROM {_ESTIMATES} JOIN dim_travel_motives ON member_key = travel_motive_key
    WHERE travel_mode_key = 'V00' AND travel_motive_key <> '0000' AND trips_yearly IS NOT NULL QUALIFY place <= 3"""

MODAL_SPLIT = f"""
    SELECT {_SERIES}, period_key,
           trips_yearly::DOUBLE / nullif(sum(trips_yearly) OVER modes, 0) AS trip_share,
           distance_yearly::DOUBLE / nullif(sum(distance_yearly) OVER modes, 0) AS km_share,
           count(trips_yearly) OVER modes AS n_modes
    FROM {_ESTIMATES} WHERE travel_mode_key <> 'V00'
    WINDOW modes AS (PARTITION BY travel_motive_key, population_key, region_key, period_key)"""

TRIP_LENGTH_SPEED = f"""
    SELECT {_PEERS}, count(*) AS n_regions, sum(distance_yearly)::DOUBLE / sum(trips_yearly) AS km_per_trip,
           (60 * sum(time_yearly))::DOUBLE / sum(trips_yearly) AS minutes_per_trip,
           sum(distance_yearly)::DOUBLE / sum(time_yearly) AS km_per_hour
    FROM {_ESTIMATES} WHERE trips_yearly > 0 AND distance_yearly > 0 AND time_yearly > 0 GROUP BY ALL"""

REGION_VS_COUNTRY = f"""
    SELECT r.fact_id, r.region_key, r.distance_yearly AS distance_km, c.distance_yearly AS country_km,
           (100 * r.distance_yearly)::DOUBLE / nullif(c.distance_yearly, 0) AS km_index
    FROM {_ESTIMATES} r LEFT JOIN (FROM {_ESTIMATES} WHERE region_key = 'C0') c USING ({_PEERS})
    WHERE r.region_key <> 'C0'"""

MARGIN_INTERVALS = f"""
    SELECT *, CASE WHEN estimate + lower_bound + upper_bound IS NULL THEN 'incomplete'
                   WHEN lower_bound <= estimate AND estimate <= upper_bound THEN 'ok' ELSE 'inconsistent' END AS status,
           (upper_bound - lower_bound)::DOUBLE / nullif(estimate, 0) AS relative_width
    FROM (SELECT {_SERIES}, period_key, max(trips_yearly) FILTER (WHERE margin_key = 'EST') AS estimate,
                 max(trips_yearly) FILTER (WHERE margin_key = 'LO95') AS lower_bound,
                 max(trips_yearly) FILTER (WHERE margin_key = 'HI95') AS upper_bound
          FROM fact_mobility WHERE margin_key IN ('EST', 'LO95', 'HI95') GROUP BY ALL)"""

YEAR_OVER_YEAR = f"""
    SELECT fact_id, year, trips_yearly AS trips, previous_trips, trips_yearly - previous_trips AS trips_change,
           (trips_yearly - previous_trips)::DOUBLE / nullif(previous_trips, 0) AS change_ratio
    FROM {_YEARLY}
    LEFT JOIN (SELECT {_SERIES}, margin_key, year + 1 AS year, trips_yearly AS previous_trips FROM {_YEARLY})
    USING ({_SERIES}, margin_key, year) WHERE margin_key = 'EST'"""

SIGNIFICANT_CHANGES = f"""
    WITH intervals AS (
        SELECT {_SERIES}, year, a.trips_yearly AS low, b.trips_yearly AS high
        FROM {_YEARLY} a JOIN {_YEARLY} b USING ({_SERIES}, year)
        WHERE a.margin_key = 'LO95' AND b.margin_key = 'HI95' AND a.trips_yearly <= b.trips_yearly)
    SELECT {_SERIES}, b.year, if(b.low > a.high, 'up', 'down') AS direction,
           if(b.low > a.high, b.low - a.high, a.low - b.high) AS gap
    FROM intervals a JOIN intervals b USING ({_SERIES})
    WHERE b.year = a.year + 1 AND (b.low > a.high OR b.high < a.low)"""

TREND_FORECAST = f"""
    SELECT {_SERIES}, n AS n_years, (n * xy - x * y)::DOUBLE / (n * xx - x * x) AS slope_km, forecast_year,
           y::DOUBLE / n + slope_km * (forecast_year - x / n) AS forecast_km
    FROM (SELECT {_SERIES}, count(*) AS n, max(year) + 1 AS forecast_year, sum(year)::BIGINT AS x,
                 sum(year * year)::BIGINT AS xx, sum(distance_yearly) AS y, sum(year * distance_yearly) AS xy
          FROM {_YEARLY} WHERE margin_key = 'EST' AND distance_yearly IS NOT NULL GROUP BY ALL HAVING n >= 3)"""

WAREHOUSE_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        f"""SELECT 'fact_mobility' AS table_name, 'wrong_id' AS check_name, count(*) AS n_checked,
                   count(*) FILTER (WHERE fact_id <> md5(concat_ws('|', {CODE_COLUMNS_SQL}))) AS n_flagged
            FROM fact_mobility""",
        *(
            f"""SELECT '{dim.table}', 'orphan_facts', count(*),
                       count(*) FILTER (WHERE {dim.column} NOT IN (SELECT member_key FROM {dim.table})) FROM fact_mobility
                UNION ALL SELECT '{dim.table}', 'unused_members', count(*),
                       count(*) FILTER (WHERE member_key NOT IN (SELECT {dim.column} FROM fact_mobility)) FROM {dim.table}
                UNION ALL SELECT '{dim.table}', 'shared_titles', count(*), count(*) FILTER (WHERE n > 1)
                FROM (SELECT count(*) OVER (PARTITION BY title) AS n FROM {dim.table})"""
            for dim in DIMENSIONS
        ),
    ]
)

_AXES = [dim for dim in DIMENSIONS if dim.table not in ("dim_regions", "dim_periods")]
CUBE_COVERAGE = f"""
    SELECT *, n_expected - n_full - n_partial - n_blank AS n_absent
    FROM (SELECT region_key, period_key,
                 {" * ".join(f"(SELECT count(*) FROM {dim.table})" for dim in _AXES)} AS n_expected,
                 count(*) FILTER (WHERE n = 6) AS n_full, count(*) FILTER (WHERE n BETWEEN 1 AND 5) AS n_partial,
                 count(*) FILTER (WHERE n = 0) AS n_blank
          FROM (SELECT r.member_key AS region_key, p.member_key AS period_key FROM dim_regions r, dim_periods p)
          LEFT JOIN (SELECT region_key, period_key, list_count([{MEASURE_COLUMNS_SQL}]) AS n FROM fact_mobility
                     WHERE {" AND ".join(f"{dim.column} IN (SELECT member_key FROM {dim.table})" for dim in _AXES)})
          USING (region_key, period_key) GROUP BY region_key, period_key)"""

TOTALS_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT *, CASE WHEN published IS NULL THEN 'no_total'
                       WHEN 2 * (known_sum - published) > n_known + 1 THEN 'excess'
                       WHEN n_known < (SELECT count(*) FROM {table} WHERE member_key <> '{total_key}') THEN 'incomplete'
                       WHEN 2 * (published - known_sum) > n_known + 1 THEN 'shortfall' ELSE 'ok' END AS status
        FROM (SELECT t.fact_id, '{axis}' AS axis, t.trips_yearly AS published, count(c.trips_yearly) AS n_known,
                     coalesce(sum(c.trips_yearly), 0)::DECIMAL(22, 2) AS known_sum
              FROM {_ESTIMATES} t
              LEFT JOIN (FROM {_ESTIMATES} SEMI JOIN {table} ON member_key = {column} WHERE {column} <> '{total_key}') c
              USING ({other_column}, population_key, region_key, period_key)
              WHERE t.{column} = '{total_key}' GROUP BY ALL)"""
    for axis, table, column, total_key, other_column in (
        ("mode", "dim_travel_modes", "travel_mode_key", "V00", "travel_motive_key"),
        (
            "motive",
            "dim_travel_motives",
            "travel_motive_key",
            "0000",
            "travel_mode_key",
        ),
    )
)

DAILY_YEARLY_CONSISTENCY = " UNION ALL ".join(
    f"""SELECT fact_id, '{name}' AS quantity, {name}_daily AS daily_value,
               {name}_yearly::DECIMAL(12, 2) AS yearly_value, ({name}_daily * 365)::DOUBLE / {unit_factor} AS expected_yearly
        FROM fact_mobility WHERE abs({name}_daily * 365 - {name}_yearly * {unit_factor}) > {tolerance} * {unit_factor}"""
    for name, unit_factor, tolerance in (
        ("trips", 1, 2.5),
        ("distance", 1, 2.5),
        ("time", 60, 0.1),
    )
)

OUTLIER_CELLS = f"""
    SELECT fact_id, trips_yearly, middle / 100 AS peer_median, spread / 100 AS peer_mad,
           (cents - middle) / spread AS score
    FROM (SELECT *, median(abs(cents - middle)) OVER (PARTITION BY {_PEERS}) AS spread
          FROM (SELECT *, median(cents) OVER (PARTITION BY {_PEERS}) AS middle,
                       count(*) OVER (PARTITION BY {_PEERS}) AS n
                FROM (SELECT *, (trips_yearly * 100)::BIGINT::DOUBLE AS cents
                      FROM {_ESTIMATES} WHERE trips_yearly IS NOT NULL)))
    WHERE n >= 5 AND spread > 0 AND abs(cents - middle) > 10 * spread"""

_NAMED_PARENT = strip(
    "[line FOR line IN string_split(r.description, chr(10)) IF starts_with(line, 'Lies in:')][1][9:]"
)
_ANCESTRY = f"""
    WITH RECURSIVE
        links AS (SELECT r.member_key AS child, p.member_key AS parent
                  FROM dim_regions r JOIN dim_regions p ON p.member_key = {_NAMED_PARENT}),
        ancestry AS (SELECT child AS node, parent AS ancestor, [child, parent] AS path FROM links WHERE child <> parent
                     UNION ALL SELECT node, parent, list_append(path, parent)
                               FROM ancestry JOIN links ON child = ancestor WHERE NOT list_contains(path, parent))"""

REGION_ANCESTORS = f"""{_ANCESTRY}
    SELECT node AS region_key, ancestor AS ancestor_key, (len(path) - 1)::INTEGER AS depth, title AS ancestor_title,
           ancestor NOT IN (SELECT child FROM links) AS is_root
    FROM ancestry JOIN dim_regions ON member_key = ancestor"""

REGION_HIERARCHY_ROLLUP = f"""{_ANCESTRY},
    figures AS (SELECT region_key, period_key, trips_yearly FROM {_ESTIMATES}
                WHERE travel_motive_key = '0000' AND population_key = 'P05' AND travel_mode_key = 'V00'
                  AND trips_yearly IS NOT NULL)
    SELECT inside.*, trips_yearly AS own_trips
    FROM (SELECT ancestor AS region_key, period_key, count(*) AS n_regions, avg(trips_yearly) AS mean_trips,
                 min(trips_yearly) AS min_trips, max(trips_yearly) AS max_trips
          FROM ancestry JOIN figures ON figures.region_key = node GROUP BY ancestor, period_key) inside
    LEFT JOIN figures USING (region_key, period_key)"""
