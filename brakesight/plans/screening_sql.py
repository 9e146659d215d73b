"""DuckDB reference queries for :mod:`brakesight.plans.screening`."""

from brakesight.plans.shared_sql import (
    IS_LABELLED,
    SENSOR_NAMES,
    build_roc_auc_sql,
    mean_rank,
    build_profile_ctes,
    build_sensor_unpivot_sql,
)


def _build_paired_readings_sql(relation: str = "cells", n_sensors: int = 170) -> str:
    """Build a self-join of the most complete sensors: ``x`` and ``y`` per readout and pair, ``place_a <= place_b``."""
    return f"""(
        WITH placed AS MATERIALIZED (
            SELECT readout_id, place, x FROM {relation} JOIN numerics USING (sensor)
            WHERE place <= {n_sensors} AND x IS NOT NULL)
        SELECT a.place AS place_a, b.place AS place_b, a.x, b.x AS y
        FROM placed AS a JOIN placed AS b USING (readout_id) WHERE a.place <= b.place)"""


def _build_correlations_sql(paired_readings: str) -> str:
    return f"""(
        SELECT place_a, place_b, count(*) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
        FROM {paired_readings} GROUP BY ALL)"""


TOP_20_SPEARMAN_CORRELATIONS = _build_correlations_sql(f"""(
    SELECT place_a, place_b, {mean_rank("x", "place_a, place_b")} AS x, {mean_rank("y", "place_a, place_b")} AS y
    FROM {_build_paired_readings_sql(n_sensors=20)})""")


def _build_high_correlation_sql(correlations: str) -> str:
    return f"""(
        SELECT row_number() OVER (ORDER BY round(abs(r), 9) DESC, place_a, place_b)::INT AS position,
            a.sensor AS sensor_a, b.sensor AS sensor_b, r, place_a, place_b
        FROM {correlations} JOIN numerics AS a ON a.place = place_a JOIN numerics AS b ON b.place = place_b
        WHERE place_a < place_b AND round(abs(r), 9) >= 0.7)"""


def build_sensor_drop_ctes(
    correlations: str, priority_expr: str, priority_source: str = "numerics"
) -> str:
    """Build recursive CTEs ending in ``drops``, which lists the lower-priority sensor of each highly correlated pair.

    A pair is skipped if either of its sensors has already been dropped.
    """
    return f"""
        merits AS MATERIALIZED (SELECT sensor, {priority_expr} AS merit FROM {priority_source}),
        strong AS MATERIALIZED {_build_high_correlation_sql(correlations)},
        verdicts AS MATERIALIZED (
            SELECT position, r, if(b.merit > a.merit, sensor_b, sensor_a) AS kept,
                if(b.merit > a.merit, sensor_a, sensor_b) AS dropped
            FROM strong JOIN merits AS a ON a.sensor = sensor_a JOIN merits AS b ON b.sensor = sensor_b),
        walk (step, intact) AS (
            SELECT 1, list(verdicts ORDER BY position) FROM verdicts
            UNION ALL
            SELECT step + 1, [pair FOR pair IN intact IF intact[1].dropped NOT IN (pair.kept, pair.dropped)]
            FROM walk WHERE len(intact) > 0),
        drops AS (
            SELECT step, intact[1].kept AS kept, intact[1].dropped AS dropped, intact[1].r AS r
            FROM walk WHERE len(intact) > 0)"""


SPEARMAN_MATRIX_SQL = f"""
WITH {build_profile_ctes()}
SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, coalesce(found.n, 0) AS n, r
FROM numerics AS a CROSS JOIN numerics AS b
LEFT JOIN {TOP_20_SPEARMAN_CORRELATIONS} AS found ON place_a = least(a.place, b.place) AND place_b = greatest(a.place, b.place)
WHERE a.place <= 20 AND b.place <= 20 AND (SELECT count(*) FROM numerics) >= 2
"""

PEARSON_TRIANGLE_SQL = f"""
WITH {build_profile_ctes()}
SELECT b.sensor AS row_sensor, a.sensor AS col_sensor, coalesce(found.n, 0) AS n, r
FROM numerics AS a JOIN numerics AS b ON a.place < b.place
LEFT JOIN {_build_correlations_sql(_build_paired_readings_sql())} AS found ON place_a = a.place AND place_b = b.place
"""

HIGH_CORRELATION_PAIRS_SQL = f"""
WITH {build_profile_ctes("readouts_present")}
SELECT 'pearson' AS method, position, sensor_a, sensor_b, r FROM {_build_high_correlation_sql(_build_correlations_sql(_build_paired_readings_sql(n_sensors=20)))}
UNION ALL SELECT 'spearman', position, sensor_a, sensor_b, r FROM {_build_high_correlation_sql(TOP_20_SPEARMAN_CORRELATIONS)}
"""

TOP_PAIR_DENSITY_SQL = f"""
WITH {build_profile_ctes()},
binned AS (
    SELECT sensor_a, sensor_b,
        least(floor((x - min(x) OVER pair) * 50 / (max(x) OVER pair - min(x) OVER pair)), 49)::INT AS bin_a,
        least(floor((y - min(y) OVER pair) * 50 / (max(y) OVER pair - min(y) OVER pair)), 49)::INT AS bin_b
    FROM {_build_paired_readings_sql(n_sensors=20)} JOIN {_build_high_correlation_sql(TOP_20_SPEARMAN_CORRELATIONS)} USING (place_a, place_b)
    WHERE position <= 5 WINDOW pair AS (PARTITION BY position))
SELECT *, count(*) AS n_points FROM binned GROUP BY ALL
"""

DROPS_BY_VARIANCE_SQL = f"""
WITH RECURSIVE {build_profile_ctes()},
filled AS (SELECT readout_id, sensor, coalesce(x, median) AS x FROM cells JOIN numerics USING (sensor)),
ranked AS MATERIALIZED (SELECT readout_id, sensor, {mean_rank("x", "sensor")} AS x FROM filled),
{build_sensor_drop_ctes(_build_correlations_sql(_build_paired_readings_sql("ranked")), "var_samp(x ORDER BY x)", "filled GROUP BY sensor")}
SELECT * FROM drops
"""

DROPS_BY_NAME_SQL = f"""
WITH RECURSIVE {build_profile_ctes()}, {build_sensor_drop_ctes(TOP_20_SPEARMAN_CORRELATIONS, "rank() OVER (ORDER BY sensor DESC)")}
SELECT * FROM drops
"""

DROPS_BY_MISSING_SQL = f"""
WITH RECURSIVE {build_profile_ctes()}, {build_sensor_drop_ctes(_build_correlations_sql(_build_paired_readings_sql()), "n")}
SELECT * FROM drops
"""

SENSOR_AUC_RANKING_SQL = f"""
WITH readings AS (
    SELECT sensor, x AS score, (class = 'pos')::INT AS label
    FROM {build_sensor_unpivot_sql("readouts_previous")} WHERE {IS_LABELLED} AND x IS NOT NULL)
SELECT sensor, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, roc_auc AS auc,
    row_number() OVER (ORDER BY round(abs(roc_auc - 0.5), 9) DESC NULLS LAST, sensor)::INT AS position
FROM {SENSOR_NAMES} LEFT JOIN {build_roc_auc_sql("sensor", "readings")} USING (sensor)
"""
