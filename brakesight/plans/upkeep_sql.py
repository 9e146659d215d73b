"""DuckDB reference queries for :mod:`brakesight.plans.upkeep`."""

from brakesight.plans.shared_sql import (
    ALL_READOUTS,
    IS_LABELLED,
    build_sensor_unpivot_sql,
)

MERGED_FINDINGS_SQL = f"""
WITH latest AS (
    SELECT readout_id, class AS verdict, finding_id FROM workshop_findings WHERE {IS_LABELLED}
    QUALIFY row_number() OVER (PARTITION BY readout_id ORDER BY found_at DESC NULLS LAST, finding_id DESC) = 1),
unmerged AS (SELECT readout_id, if({IS_LABELLED}, class, NULL) AS old_class FROM readouts_present)
SELECT readout_id, old_class, coalesce(verdict, old_class) AS class, finding_id
FROM unmerged LEFT JOIN latest USING (readout_id)
"""

MERGED_HISTORY_SQL = f"""
WITH winners AS (
    SELECT * FROM {ALL_READOUTS} WHERE truck_id IS NOT NULL AND read_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY truck_id, read_at ORDER BY dataset = 'present' DESC, readout_id DESC) = 1)
SELECT dataset, readout_id, truck_id, year(read_at)::INT AS read_year, class, (count(*) - count(x))::INT AS n_missing
FROM {build_sensor_unpivot_sql("winners")} GROUP BY ALL
"""
