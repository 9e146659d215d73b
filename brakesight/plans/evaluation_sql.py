"""DuckDB SQL equivalents of the queries in :mod:`brakesight.plans.evaluation`."""

from brakesight.plans.shared_sql import (
    LABELLED_SCORES,
    build_roc_auc_sql,
    build_cost_curves_sql,
    build_confusion_matrix_sql,
)

MONTHLY_SCORES = f"""(
    SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM {LABELLED_SCORES} WHERE scored_at IS NOT NULL)"""

_ROC_COUNTS = f"""(
    SELECT DISTINCT model_name, score AS threshold,
        (sum(label) OVER reaching)::BIGINT AS tp, (sum(1 - label) OVER reaching)::BIGINT AS fp,
        (sum(label) OVER model)::BIGINT AS n_pos, (sum(1 - label) OVER model)::BIGINT AS n_neg
    FROM {LABELLED_SCORES}
    WINDOW model AS (PARTITION BY model_name), reaching AS (PARTITION BY model_name ORDER BY score DESC))"""

COST_CURVES = f"SELECT * FROM {build_cost_curves_sql('model_name')}"

_METRICS = """tp, fp, fn, tn, cost, (tp + tn) / (n_pos + n_neg) AS accuracy,
    tp / greatest(tp + fp, 1) AS pos_precision, tp / greatest(tp + fn, 1) AS pos_recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS pos_f1, roc_auc"""

TUNED_EVALUATION = f"""
SELECT model_name, idx, threshold, {_METRICS}
FROM {build_cost_curves_sql("model_name")} JOIN {build_roc_auc_sql("model_name")} USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost, idx) = 1
"""

UNTUNED_EVALUATION = f"""
WITH decided AS (SELECT model_name, {build_confusion_matrix_sql("0.5")} FROM {LABELLED_SCORES} GROUP BY model_name)
SELECT model_name, 0.5::DOUBLE AS threshold, {_METRICS} FROM decided JOIN {build_roc_auc_sql("model_name")} USING (model_name)
"""

REPAIR_WORKLIST = """
WITH latest AS (
    SELECT * FROM score_log WHERE truck_id IS NOT NULL AND scored_at IS NOT NULL AND score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model_name, truck_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT model_name, truck_id, score_id, score, depot_id, depot_name,
    row_number() OVER (PARTITION BY model_name, depot_id ORDER BY score DESC, truck_id)::INT AS position
FROM latest LEFT JOIN depots USING (depot_id) WHERE score >= 0.021
"""

COSTS_BY_DEPOT = f"""
SELECT model_name, depot_id, {build_confusion_matrix_sql("0.021")}, 500 * (tp + fn) AS cost_inspect_none,
    25 * (tp + fn) + 10 * (fp + tn) AS cost_inspect_all, cost_inspect_none - cost AS saving
FROM {LABELLED_SCORES} GROUP BY model_name, depot_id
"""

CONFUSION_MATRICES = f"""
SELECT model_name, cell.label, prediction,
    count(*) FILTER (log.label = cell.label AND (score >= 0.5)::INT = prediction) AS n
FROM {LABELLED_SCORES} AS log, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell (label, prediction) GROUP BY ALL
"""

CLASSIFICATION_REPORTS = f"""
WITH decided AS (SELECT *, (score >= 0.021)::INT AS prediction FROM {LABELLED_SCORES}),
classes AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS support, avg((label = prediction)::INT) AS accuracy,
        count(*) FILTER (label = class AND prediction = class) AS hits,
        hits / greatest(count(*) FILTER (prediction = class), 1) AS p, hits / greatest(support, 1) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM decided, (VALUES (0), (1)) AS known (class) GROUP BY model_name, class)
SELECT model_name, class::VARCHAR AS item, p AS "precision", r AS recall, f1, support, accuracy FROM classes
UNION ALL SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY model_name
"""

SCORE_CALIBRATION = f"""
WITH bands AS (SELECT unnest([0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 0.8]::DOUBLE[]) AS band_start)
SELECT model_name, band_start, count(*) AS n, sum(label)::BIGINT AS n_pos, avg(score) AS mean_score,
    n_pos / n AS fault_rate
FROM {LABELLED_SCORES} ASOF JOIN bands ON score >= band_start GROUP BY model_name, band_start
"""

ROC_AUC_BY_DEPOT = f"SELECT * FROM {build_roc_auc_sql('model_name, depot_id')}"

ROC_CURVES = f"""
SELECT model_name, threshold, tp, fp, tp / nullif(n_pos, 0) AS tpr, fp / nullif(n_neg, 0) AS fpr FROM {_ROC_COUNTS}
"""

BEST_THRESHOLD_BY_DEPOT = f"""
WITH fleet AS (SELECT model_name, first(idx ORDER BY cost, idx) AS fleet_idx FROM {build_cost_curves_sql("model_name")} GROUP BY ALL)
SELECT model_name, depot_id, idx, threshold, cost, fleet_idx,
    max(cost) FILTER (idx = fleet_idx) OVER (PARTITION BY model_name, depot_id) AS fleet_cost, fleet_cost - cost AS gain
FROM {build_cost_curves_sql("model_name, depot_id")} JOIN fleet USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name, depot_id ORDER BY cost, idx) = 1
"""

BEST_THRESHOLD_ANY_SCORE = f"""
WITH candidates AS (
    SELECT * FROM {_ROC_COUNTS} UNION SELECT model_name, NULL, 0, 0, n_pos, n_neg FROM {_ROC_COUNTS})
SELECT model_name, threshold, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn, 25 * tp + 10 * fp + 500 * fn AS cost
FROM candidates QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost, threshold NULLS LAST) = 1
"""

BEST_THRESHOLD_BY_PLAN = f"""
WITH priced AS (
    SELECT model_name, plan_id, idx, threshold, tp, fp, fn, tn, tp_cost * tp + fp_cost * fp + fn_cost * fn AS cost
    FROM {build_cost_curves_sql("model_name")}, cost_plans)
SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY model_name, plan_id ORDER BY cost, idx) = 1
"""

THRESHOLD_BACKTEST_SQL = f"""
WITH monthly AS MATERIALIZED {build_cost_curves_sql("model_name, month_start", MONTHLY_SCORES)},
tuned AS (
    SELECT this.*, sum(past.cost) AS past_cost
    FROM monthly AS this JOIN monthly AS past USING (model_name, idx)
    WHERE past.month_start < this.month_start GROUP BY ALL)
SELECT model_name, month_start, tp + fp + fn + tn AS n, idx, cost,
    min(cost) OVER (PARTITION BY model_name, month_start) AS hindsight_cost
FROM tuned QUALIFY row_number() OVER (PARTITION BY model_name, month_start ORDER BY past_cost, idx) = 1
"""

MODEL_COMPARISON_SQL = f"""
WITH kept AS (
    SELECT *, score >= 0.021 AS flagged, if(flagged, if(label = 1, 25, 10), 500 * label) AS cost FROM {LABELLED_SCORES}
    QUALIFY row_number() OVER (PARTITION BY check_id, model_name ORDER BY score_id DESC) = 1)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_checks,
    count(*) FILTER (a.flagged AND NOT b.flagged) AS only_a, count(*) FILTER (b.flagged AND NOT a.flagged) AS only_b,
    sum(a.cost)::BIGINT AS cost_a, sum(b.cost)::BIGINT AS cost_b
FROM kept AS a JOIN kept AS b USING (check_id) WHERE a.model_name < b.model_name GROUP BY ALL
"""
