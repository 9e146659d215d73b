"""DuckDB reference queries for the final results of :mod:`brakesight.streaming.readouts`."""

from brakesight.plans.shared_sql import (
    CSV_NULL_VALUES,
    IS_LABELLED,
    build_profile_ctes,
    build_sensor_unpivot_sql,
)

UPLOAD_COUNTS_SQL = f"""
WITH lines AS (
    SELECT file_name, string_split(line_text, ',') AS fields,
        CASE WHEN coalesce(line_text, '') = '' OR fields[1] = 'class' THEN 'skipped'
            WHEN len(fields) != 171 THEN 'malformed' WHEN fields[1] IN {CSV_NULL_VALUES} THEN 'unlabelled'
            ELSE 'accepted' END AS status
    FROM upload_lines)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status = 'unlabelled') AS n_unlabelled,
    count(*) FILTER (status = 'accepted') AS n_accepted,
    count(*) FILTER (status = 'accepted' AND fields[1] = 'pos') AS n_pos
FROM lines GROUP BY file_name
"""

MONTHLY_DRIFT_SQL = f"""
WITH {build_profile_ctes()},
months AS (
    SELECT date_trunc('month', read_at)::DATE AS month_start, sensor, count(x) AS n,
        100 * (count(*) - count(x)) / count(*) AS missing_pct, favg(x) AS mean
    FROM {build_sensor_unpivot_sql("readouts_present")} WHERE read_at IS NOT NULL GROUP BY ALL)
SELECT months.*, (months.mean - stats.mean) / nullif(std, 0) AS shift, coalesce(abs(shift) > 0.5, false) AS alert
FROM months LEFT JOIN stats USING (sensor)
"""

LABELLED_CASES_SQL = f"""
SELECT DISTINCT finding_id, readout_id, truck_id, (findings.class = 'pos')::INT AS label,
    (epoch_us(found_at) - epoch_us(read_at)) // 1000000 AS delay_seconds
FROM (FROM workshop_findings WHERE {IS_LABELLED}) AS findings JOIN readouts_present USING (readout_id)
WHERE found_at BETWEEN read_at AND read_at + INTERVAL 30 DAYS
"""
