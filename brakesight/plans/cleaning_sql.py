"""DuckDB reference queries for :mod:`brakesight.plans.cleaning`."""

from brakesight.plans.shared_sql import (
    UNPIVOTED_ATTRIBUTES,
    ALL_READOUTS,
    CATEGORY_STATS,
    IS_LABELLED,
    number,
    build_profile_ctes,
    build_sensor_unpivot_sql,
    build_statistics_sql,
)

_NUMERIC_ATTRIBUTES = (
    "payload_kg",
    "axle_count",
    "build_year",
    "odometer_km",
    "tank_bar",
    "has_trailer",
)

NORMALISED_REGISTER = f"""
SELECT *
FROM (
    SELECT truck_id, depot_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE (truck_id, depot_id)), ''), 'na'), 'NA')
    FROM trucks)
JOIN (SELECT truck_id, (count(*) - count(value))::INT AS n_missing FROM {UNPIVOTED_ATTRIBUTES} GROUP BY ALL) USING (truck_id)
"""

COLUMN_ROLES = f"""
WITH cells (table_name, column_name, is_present, number) AS (
    SELECT 'trucks', attribute, value IS NOT NULL, number FROM {UNPIVOTED_ATTRIBUTES}
    UNION ALL SELECT 'readouts_previous', 'class', {IS_LABELLED}, {number("class")} FROM readouts_previous
    UNION ALL SELECT 'readouts_previous', sensor, x IS NOT NULL, x FROM {build_sensor_unpivot_sql("readouts_previous")})
SELECT table_name, column_name, count(*) FILTER (is_present) AS n_present, count(number) AS n_numbers,
    CASE WHEN n_numbers < n_present THEN 'categorical' WHEN bool_or(number NOT IN (0, 1)) THEN 'numeric'
        ELSE 'binary' END AS role
FROM cells GROUP BY table_name, column_name
"""

COERCED_NUMBERS = f"""
SELECT truck_id, {", ".join(f"max(number) FILTER (attribute = '{name}') AS {name}" for name in _NUMERIC_ATTRIBUTES)},
    (count(value) - count(number))::INT AS n_rejected
FROM {UNPIVOTED_ATTRIBUTES} WHERE attribute IN {_NUMERIC_ATTRIBUTES} GROUP BY truck_id
"""

LABELS_AND_WEIGHTS = f"""
SELECT dataset, readout_id, (class = 'pos')::INT AS label, if(class = 'pos', 50, 1)::DOUBLE AS weight
FROM {ALL_READOUTS} WHERE {IS_LABELLED}
"""

CELLS_FILLED_BY_SKEW = f"""
WITH {build_profile_ctes()}
SELECT readout_id, sensor, method, fill_value FROM cells JOIN numerics USING (sensor) WHERE x IS NULL
"""

PRESENT_CELLS_FILLED = f"""
WITH {build_profile_ctes()}
SELECT readout_id, sensor, if(is_numeric, method, 'mode') AS method,
    if(is_numeric, fill_value, (mean > 0.5)::DOUBLE) AS fill_value
FROM {build_sensor_unpivot_sql("readouts_present")} JOIN stats USING (sensor) WHERE x IS NULL AND n > 0
"""

FILLED_CATEGORIES = f"""
SELECT truck_id, attribute, coalesce(cells.value, dominant_value, 'Missing') AS value,
    cells.value IS NULL AS was_missing
FROM {UNPIVOTED_ATTRIBUTES} AS cells JOIN {CATEGORY_STATS} USING (attribute)
"""

REGISTER_FILL_AUDIT = f"""
WITH categories AS {CATEGORY_STATS},
cells AS (
    SELECT attribute, if(isfinite(number), number, NULL) AS x
    FROM {UNPIVOTED_ATTRIBUTES} ANTI JOIN categories USING (attribute))
SELECT attribute, 'numeric' AS role, n_missing, method, fill_value AS fill_number, NULL::VARCHAR AS fill_text,
    skew AS statistic
FROM {build_statistics_sql("cells", "attribute")} WHERE is_numeric AND n_missing > 0
UNION ALL
SELECT attribute, 'categorical', n_missing, if(top_share > 0.5, 'mode', 'special category'), NULL,
    coalesce(dominant_value, 'Missing'), top_share
FROM categories WHERE n_missing > 0
"""
