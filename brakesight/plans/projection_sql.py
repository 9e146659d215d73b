"""DuckDB reference queries for the :mod:`brakesight.plans.projection` results that do not require eigenvectors."""

from brakesight.plans.shared_sql import build_profile_ctes

STANDARD_SCORES_SQL = f"""
WITH {build_profile_ctes("readouts_present")},
filled AS (SELECT *, coalesce(x, median) AS value FROM cells JOIN numerics USING (sensor))
SELECT readout_id, sensor,
    if(min_value = max_value, 0, (value - favg(value) OVER whole) / stddev_pop(value) OVER whole) AS z,
    x IS NULL AS was_missing
FROM filled WINDOW whole AS (PARTITION BY sensor)
"""
