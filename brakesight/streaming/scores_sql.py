"""DuckDB reference queries for the final results of :mod:`brakesight.streaming.scores`."""

from brakesight.plans.shared_sql import (
    LABELLED_SCORES,
    build_cost_curves_sql,
    build_confusion_matrix_sql,
)

DAILY_COSTS_SQL = f"""
SELECT model_name, scored_at::DATE AS day, {build_confusion_matrix_sql("0.021")},
    count(*) FILTER (logged_at > scored_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT * FROM {LABELLED_SCORES}) WHERE scored_at IS NOT NULL GROUP BY model_name, day
"""

BEST_THRESHOLD_BY_DISTRICT_SQL = f"""
WITH located AS (SELECT DISTINCT * FROM {LABELLED_SCORES} LEFT JOIN depots USING (depot_id))
SELECT model_name, district, tp + fp + fn + tn AS n, idx, threshold, cost
FROM {build_cost_curves_sql("model_name, district", "located")}
QUALIFY row_number() OVER (PARTITION BY model_name, district ORDER BY cost, idx) = 1
"""

REPAIR_ALERTS_SQL = """
SELECT score_id, model_name, truck_id, score,
    lag(score) OVER (PARTITION BY model_name, truck_id ORDER BY scored_at, score_id) AS previous_score
FROM (SELECT DISTINCT * FROM score_log WHERE truck_id IS NOT NULL AND scored_at IS NOT NULL AND score BETWEEN 0 AND 1)
QUALIFY score >= 0.021 AND coalesce(previous_score < 0.021, true)
"""
