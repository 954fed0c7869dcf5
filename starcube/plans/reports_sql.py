"""DuckDB SQL equivalents of the jobs in ``reports``."""

from starcube.model import MEASURES
from starcube.plans.inputs_sql import (
    MEASURE_COLUMNS_SQL,
    unpivot_codes,
    contains_any_word,
    rounded_mean,
    total,
    with_input_ctes,
)

# Dimension titles are never null, so a null title means the fact has no matching dimension member.
TITLED_FACTS = """(
    SELECT f.*,
           (SELECT title FROM dim_travel_motives WHERE member_key = travel_motive_key) AS travel_motive,
           (SELECT title FROM dim_population WHERE member_key = population_key) AS population_segment,
           (SELECT title FROM dim_travel_modes WHERE member_key = travel_mode_key) AS travel_mode,
           (SELECT title FROM dim_margins WHERE member_key = margin_key) AS margin,
           (SELECT title FROM dim_regions WHERE member_key = region_key) AS region,
           (SELECT title FROM dim_periods WHERE member_key = period_key) AS year
    FROM fact_mobility f)"""

FOR_SHOPPING = contains_any_word("travel_motive", "groceries", "shopping")
_TO_WORK = contains_any_word("travel_motive", "work", "commut")
_TO_EDUCATION = contains_any_word("travel_motive", "education", "course", "school")
_CYCLED = contains_any_word("travel_mode", "bike", "bicycle")
_IN_THE_WEST = contains_any_word("region", "west")
_SEGMENT = "population_key, region_key"

SHOPPING_TRIPS = f"""
    SELECT travel_mode, region AS urbanization_level, {total("trips_yearly")} AS total_trips
    FROM {TITLED_FACTS} WHERE {FOR_SHOPPING} AND travel_mode IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL ORDER BY total_trips DESC NULLS FIRST"""

WEST_BIKE_KM = f"""
    SELECT region, population_segment, travel_mode, travel_motive, {total("distance_yearly")} AS total_km
    FROM {TITLED_FACTS}
    WHERE region || population_segment || travel_motive IS NOT NULL
      AND (({contains_any_word("travel_mode", "bike")} AND {_IN_THE_WEST})
           OR ({contains_any_word("travel_mode", "bicycle")} AND {_TO_WORK}))
    GROUP BY ALL ORDER BY total_km DESC NULLS FIRST, 1, 2, 3, 4 LIMIT 10"""

RARE_MOTIVES = f"""
    SELECT travel_motive AS travel_reason, {total("trips_yearly")} AS total_trips
    FROM {TITLED_FACTS}
    SEMI JOIN (SELECT {_SEGMENT} FROM {TITLED_FACTS} WHERE {_CYCLED} GROUP BY {_SEGMENT}
               ORDER BY sum(distance_yearly) DESC NULLS FIRST, {_SEGMENT} LIMIT 8) USING ({_SEGMENT})
    WHERE contains(year, '2022') AND travel_motive IS NOT NULL AND trips_yearly IS NOT NULL
    GROUP BY ALL ORDER BY 2, 1 LIMIT 3"""

EDUCATION_AVG_TRIPS = f"""
    SELECT year, {rounded_mean("trips_yearly")} AS avg_trips
    FROM {TITLED_FACTS}
    SEMI JOIN (SELECT {_SEGMENT}, sum(time_yearly) AS hours FROM {TITLED_FACTS} WHERE {_TO_EDUCATION}
               GROUP BY ALL HAVING hours > 0 ORDER BY hours, {_SEGMENT} LIMIT 10) USING ({_SEGMENT})
    WHERE year IS NOT NULL GROUP BY year ORDER BY year"""

SHOPPING_TRIPS_BY_URBANISATION = f"""
    SELECT travel_mode_key, region_key, travel_mode, region AS urbanization_level,
           {total("trips_yearly")} AS total_trips, count(*) - count(trips_yearly) AS n_missing
    FROM {TITLED_FACTS}
    WHERE margin_key = 'EST' AND population_key = 'P05' AND travel_mode_key <> 'V00' AND {FOR_SHOPPING}
      AND region_key IN ('U1', 'U2', 'U3', 'U4', 'U5') AND travel_mode IS NOT NULL AND region IS NOT NULL
    GROUP BY ALL"""

WEST_BIKE_COMMUTERS = f"""
    SELECT *, row_number() OVER (ORDER BY total_km DESC, {_SEGMENT})::INTEGER AS place
    FROM (SELECT {_SEGMENT}, region, {total("distance_yearly")} AS total_km FROM {TITLED_FACTS}
          WHERE margin_key = 'EST' AND {_IN_THE_WEST} AND {_CYCLED} AND {_TO_WORK} GROUP BY ALL)
    WHERE total_km IS NOT NULL QUALIFY place <= 10"""

TOP_CYCLISTS_RARE_MOTIVES = f"""
    SELECT *, row_number() OVER (ORDER BY total_trips, travel_motive_key)::INTEGER AS place
    FROM (SELECT travel_motive_key, travel_motive AS travel_reason, {total("trips_yearly")} AS total_trips
          FROM {TITLED_FACTS}
          SEMI JOIN (SELECT {_SEGMENT}, sum(distance_yearly) AS km FROM {TITLED_FACTS}
                     WHERE margin_key = 'EST' AND travel_motive_key = '0000' AND {_CYCLED}
                     GROUP BY ALL HAVING km IS NOT NULL ORDER BY km DESC, {_SEGMENT} LIMIT 8) USING ({_SEGMENT})
          WHERE margin_key = 'EST' AND period_key = 'Y2022' AND travel_mode_key = 'V00' AND travel_motive_key <> '0000'
          GROUP BY ALL)
    WHERE total_trips IS NOT NULL AND travel_reason IS NOT NULL QUALIFY place <= 3"""

LOW_EDUCATION_TIME_TRIPS = f"""
    SELECT period_key, count(trips_yearly) AS n_segments, {rounded_mean("trips_yearly")} AS avg_trips
    FROM fact_mobility
    SEMI JOIN (SELECT {_SEGMENT}, sum(time_yearly) AS hours FROM {TITLED_FACTS}
               WHERE margin_key = 'EST' AND travel_mode_key = 'V00' AND {_TO_EDUCATION}
               GROUP BY ALL HAVING hours > 0 ORDER BY hours, {_SEGMENT} LIMIT 10) USING ({_SEGMENT})
    WHERE margin_key = 'EST' AND travel_mode_key = 'V00' AND travel_motive_key = '0000' GROUP BY period_key"""

JOIN_STAR = f"""
    SELECT fact_id, travel_motive, population_segment, travel_mode, margin, region, year, {MEASURE_COLUMNS_SQL}
    FROM {TITLED_FACTS}
    WHERE travel_motive || population_segment || travel_mode || margin || region || year IS NOT NULL"""

MEMBER_SEARCH = with_input_ctes(f"""
    SELECT word, coalesce(m.table_name, '') AS table_name, coalesce(m.member_key, '') AS member_key, title,
           count(fact_id) AS n_facts
    FROM unnest(['groceries', 'shopping', 'west', 'bike', 'bicycle', 'work', 'commut', 'education', 'course', 'school',
                 '2022']) words(word)
    LEFT JOIN stored_members m ON contains(lower(title), word)
    LEFT JOIN ({unpivot_codes("fact_mobility")}) c ON c.table_name = m.table_name AND c.member_key = m.member_key
    GROUP BY ALL""")

MEASURES_LONG = " UNION ALL ".join(
    f"SELECT fact_id, '{measure.column}' AS measure, {measure.column}::DECIMAL(12, 2) AS amount, '{measure.unit}' AS unit, "
    f"'{measure.time_basis}' AS time_basis FROM fact_mobility WHERE {measure.column} IS NOT NULL"
    for measure in MEASURES
)

PERIOD_PIVOT_REPORT = f"""
    SELECT travel_motive_key, population_key, travel_mode_key, region_key,
           {", ".join(f"max(trips_yearly) FILTER (WHERE period_key = 'Y{y}') AS trips_{y}" for y in range(2017, 2023))}
    FROM fact_mobility WHERE margin_key = 'EST' GROUP BY ALL"""

MOBILITY_ROLLUP = " UNION ALL ".join(
    f"""SELECT {_SEGMENT}, period_key, {motive} AS travel_motive_key, {mode} AS travel_mode_key, count(*) AS n_cells,
               count(*) - count(trips_yearly) AS n_missing, {total("trips_yearly")} AS total_trips,
               {total("distance_yearly")} AS total_km, {total("time_yearly")} AS total_hours
        FROM fact_mobility f
        WHERE margin_key = 'EST' AND f.travel_motive_key <> '0000' AND f.travel_mode_key <> 'V00' GROUP BY ALL"""
    for motive, mode in (
        ("f.travel_motive_key", "'V00'"),
        ("'0000'", "f.travel_mode_key"),
        ("'0000'", "'V00'"),
    )
)
