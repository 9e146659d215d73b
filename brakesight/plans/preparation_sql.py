"""DuckDB SQL equivalents of the queries in :mod:`brakesight.plans.preparation`."""

from brakesight.plans.screening_sql import (
    TOP_20_SPEARMAN_CORRELATIONS,
    build_sensor_drop_ctes,
)
from brakesight.plans.shared_sql import (
    ALL_READOUTS,
    IS_LABELLED,
    build_profile_ctes,
    build_sensor_unpivot_sql,
    build_statistics_sql,
)

PREPARED_INPUTS_SQL = f"""
WITH RECURSIVE {build_profile_ctes(f"(SELECT * FROM readouts_previous WHERE {IS_LABELLED})")}, {build_sensor_drop_ctes(TOP_20_SPEARMAN_CORRELATIONS, "std")},
kept AS (SELECT * FROM {build_sensor_unpivot_sql(ALL_READOUTS)} WHERE {IS_LABELLED} AND sensor NOT IN (SELECT dropped FROM drops)),
fills AS (
    SELECT dataset, sensor, fill_value FROM {build_statistics_sql("kept", "dataset, sensor")} WHERE is_numeric AND n_missing > 0)
SELECT dataset, sensor, count(*) AS n_rows, count(*) FILTER (class = 'pos') AS n_pos,
    count(fill_value) FILTER (x IS NULL) AS n_filled, fill_value, favg(coalesce(x, fill_value)) AS mean_after
FROM kept LEFT JOIN fills USING (dataset, sensor) GROUP BY ALL
"""
