"""DuckDB SQL equivalents of the queries in :mod:`brakesight.plans.monitoring`."""

from brakesight.plans.shared_sql import (
    ALL_READOUTS,
    SENSOR_NAMES,
    build_sensor_unpivot_sql,
)

SENSOR_DRIFT_SQL = f"""
WITH shares AS (
    SELECT *,
        count(x) FILTER (dataset = 'previous') OVER up_to / nullif(count(x) FILTER (dataset = 'previous') OVER whole, 0)
        - count(x) FILTER (dataset = 'present') OVER up_to / nullif(count(x) FILTER (dataset = 'present') OVER whole, 0)
            AS difference
    FROM {build_sensor_unpivot_sql(ALL_READOUTS)}
    WINDOW whole AS (PARTITION BY sensor), up_to AS (PARTITION BY sensor ORDER BY x))
SELECT sensor, count(x) FILTER (dataset = 'previous') AS n_previous, count(x) FILTER (dataset = 'present') AS n_present,
    avg(if(x IS NULL, 100, 0)) FILTER (dataset = 'present') - avg(if(x IS NULL, 100, 0)) FILTER (dataset = 'previous')
        AS missing_change,
    max(abs(difference)) AS distance,
    row_number() OVER (ORDER BY round(distance, 9) DESC NULLS LAST, sensor)::INT AS position
FROM {SENSOR_NAMES} LEFT JOIN shares USING (sensor) GROUP BY sensor
"""

NEW_TRUCK_SHARE_SQL = """
WITH marked AS (
    SELECT *, NOT EXISTS (FROM readouts_previous AS past WHERE past.truck_id = this.truck_id) AS is_new
    FROM readouts_present AS this WHERE truck_id IS NOT NULL AND read_at IS NOT NULL)
SELECT date_trunc('month', read_at)::DATE AS month_start, count(*) AS n_readouts,
    count(*) FILTER (is_new) AS n_new_readouts, count(DISTINCT truck_id) AS n_trucks,
    count(DISTINCT truck_id) FILTER (is_new) AS n_new_trucks, n_new_readouts / n_readouts AS new_share
FROM marked GROUP BY month_start
"""
