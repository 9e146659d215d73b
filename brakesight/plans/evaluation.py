"""Evaluate production models from their logged scores: costs, thresholds and classification metrics.

A log entry is included if its score is a valid probability and its label is known. Scores at or above the threshold
are predicted positive. Entries with a null depot form a separate group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.costs import (
    REPAIR_THRESHOLD,
    DEFAULT_COST_MATRIX,
    CostMatrix,
    meets_threshold,
)
from brakesight.functions.sql_text import aliased_exprs
from brakesight.operators.ordering import latest_per_group, with_distributed_row_number
from brakesight.operators.outcomes import (
    ACCURACY,
    calibration,
    class_measures,
    class_report,
    confusion_cells,
    head_to_head,
    outcome_counts,
)
from brakesight.operators.roc import area_under, cheapest_point, roc_curves, roc_points
from brakesight.operators.thresholds import (
    THRESHOLD_GRID,
    backtest,
    cheapest,
    cheapest_locally,
    cheapest_per_plan,
    cost_curves,
)
from brakesight.session import run_concurrently
from brakesight.sources.scores import (
    filter_actionable_scores,
    read_labelled_scores,
    read_monthly_scores,
)
from brakesight.sources.store import save_table, save_tables
from brakesight.sources.tables import read_table
from brakesight.sources.workspace import resolve_output_folder

_MODEL_KEYS = ["model_name"]
_MODEL_DEPOT_KEYS = ["model_name", "depot_id"]


def tune_and_store(
    scores_df: DataFrame,
    folder: str,
    thresholds: Sequence[float] = THRESHOLD_GRID,
    cost_matrix: CostMatrix = DEFAULT_COST_MATRIX,
) -> DataFrame:
    """Evaluate each ``model_name`` in the labelled scores at its minimum-cost threshold and save the chart data.

    Writes ``cost_curve``, ``confusion_matrix``, ``class_report``, ``roc_curve`` and the returned ``evaluation``.
    """
    curves_df, roc_points_df = run_concurrently(
        scores_df.sparkSession,
        [
            lambda: save_table(
                cost_curves(scores_df, _MODEL_KEYS, thresholds, cost_matrix),
                f"{folder}/cost_curve",
            ),
            lambda: roc_points(scores_df, _MODEL_KEYS),
        ],
    )
    best_thresholds_df = cheapest(curves_df, _MODEL_KEYS)
    tables = {
        "evaluation": _with_metrics(best_thresholds_df, roc_points_df),
        "confusion_matrix": confusion_cells(best_thresholds_df, _MODEL_KEYS),
        "class_report": class_report(best_thresholds_df, _MODEL_KEYS),
        "roc_curve": roc_curves(roc_points_df, _MODEL_KEYS),
    }
    return save_tables(tables, folder)["evaluation"]


def tune_threshold_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Sequence[float] = THRESHOLD_GRID,
    cost_matrix: CostMatrix = DEFAULT_COST_MATRIX,
) -> DataFrame:
    """Return each model's minimum-cost threshold with its confusion counts and metrics.

    Writes the same tables as :func:`tune_and_store`.
    """
    folder = resolve_output_folder(spark, output_dir, "evaluate")
    return tune_and_store(
        read_labelled_scores(spark, data_dir), folder, thresholds, cost_matrix
    )


def evaluate_at_threshold(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    cost_matrix: CostMatrix = DEFAULT_COST_MATRIX,
) -> DataFrame:
    """Return each model's confusion counts, cost and metrics at ``threshold``. The default is the untuned baseline."""
    scores_df = read_labelled_scores(spark, data_dir)
    return _with_metrics(
        cost_curves(scores_df, _MODEL_KEYS, [threshold], cost_matrix).drop("idx"),
        roc_points(scores_df, _MODEL_KEYS),
    )


def repair_worklist(
    spark: SparkSession, data_dir: str, threshold: float = REPAIR_THRESHOLD
) -> DataFrame:
    """Rank the trucks whose latest score meets the inspection threshold, per model and depot, highest score first.

    Unlabelled scores are included.
    """
    scores_df = filter_actionable_scores(read_table(spark, data_dir, "score_log"))
    latest_df = latest_per_group(
        scores_df, ["model_name", "truck_id"], ["scored_at", "score_id"]
    )
    flagged_df = latest_df.filter(meets_threshold(threshold)).select(
        "model_name", "truck_id", "score_id", "score", "depot_id"
    )
    ranked_df = with_distributed_row_number(
        flagged_df, _MODEL_DEPOT_KEYS, ["score DESC", "truck_id"]
    )
    depots_df = read_table(spark, data_dir, "depots")
    return ranked_df.join(depots_df, "depot_id", "left").select(
        *flagged_df.columns, "depot_name", *aliased_exprs(position="int(position)")
    )


def business_cost_by_depot(
    spark: SparkSession,
    data_dir: str,
    threshold: float = REPAIR_THRESHOLD,
    cost_matrix: CostMatrix = DEFAULT_COST_MATRIX,
) -> DataFrame:
    """Compare each model's cost per depot with the inspect-none and inspect-all baselines."""
    outcomes_df = outcome_counts(
        read_labelled_scores(spark, data_dir),
        _MODEL_DEPOT_KEYS,
        meets_threshold(threshold),
        cost_matrix,
    )
    inspect_none_cost = cost_matrix.total("0", "0", "tp + fn")
    inspect_all_cost = cost_matrix.total("tp + fn", "fp + tn", "0")
    return outcomes_df.select(
        "*",
        *aliased_exprs(
            cost_inspect_none=inspect_none_cost,
            cost_inspect_all=inspect_all_cost,
            saving=f"{inspect_none_cost} - cost",
        ),
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return all four cells of each model's confusion matrix."""
    return confusion_cells(
        outcome_counts(
            read_labelled_scores(spark, data_dir),
            _MODEL_KEYS,
            meets_threshold(threshold),
        ),
        _MODEL_KEYS,
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = REPAIR_THRESHOLD
) -> DataFrame:
    """Return each model's accuracy and its per-class and averaged precision, recall and F1."""
    return class_report(
        outcome_counts(
            read_labelled_scores(spark, data_dir),
            _MODEL_KEYS,
            meets_threshold(threshold),
        ),
        _MODEL_KEYS,
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the observed fault rate in each score bin.

    A well-calibrated model's threshold can be derived from the cost matrix alone; otherwise it must be tuned.
    """
    return calibration(read_labelled_scores(spark, data_dir), _MODEL_KEYS)


def roc_auc_by_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and depot."""
    return area_under(
        roc_points(read_labelled_scores(spark, data_dir), _MODEL_DEPOT_KEYS),
        _MODEL_DEPOT_KEYS,
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve, with one point per distinct score."""
    return roc_curves(
        roc_points(read_labelled_scores(spark, data_dir), _MODEL_KEYS), _MODEL_KEYS
    )


def cost_curve(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = THRESHOLD_GRID,
    cost_matrix: CostMatrix = DEFAULT_COST_MATRIX,
) -> DataFrame:
    """Return each model's confusion counts and repair cost at every threshold in the grid."""
    return cost_curves(
        read_labelled_scores(spark, data_dir), _MODEL_KEYS, thresholds, cost_matrix
    )


def best_threshold_by_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost threshold per model and depot, and its ``gain`` over the model's fleet-wide threshold."""
    curves_df = cost_curves(read_labelled_scores(spark, data_dir), _MODEL_DEPOT_KEYS)
    best_thresholds_df = cheapest_locally(
        curves_df, _MODEL_KEYS, "depot_id"
    ).selectExpr("*", "shared_cost - cost AS gain")
    return best_thresholds_df.withColumnsRenamed(
        {"shared_idx": "fleet_idx", "shared_cost": "fleet_cost"}
    )


def best_threshold_any_score(
    spark: SparkSession, data_dir: str, cost_matrix: CostMatrix = DEFAULT_COST_MATRIX
) -> DataFrame:
    """Find each model's minimum-cost threshold by searching all its distinct scores instead of a grid.

    The threshold is null if flagging nothing costs less.
    """
    return cheapest_point(
        roc_points(read_labelled_scores(spark, data_dir), _MODEL_KEYS),
        _MODEL_KEYS,
        cost_matrix,
    )


def best_threshold_by_cost_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's minimum-cost threshold for every cost plan. The score log is scanned once for all plans."""
    cost_plans_df = read_table(spark, data_dir, "cost_plans")
    return cheapest_per_plan(
        cost_curve(spark, data_dir), _MODEL_KEYS, cost_plans_df, len(THRESHOLD_GRID)
    )


def threshold_backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model's threshold by month over an expanding window.

    Returns each month's cost at the threshold tuned on all earlier months, and its minimum cost in hindsight.
    """
    curves_df = cost_curves(
        read_monthly_scores(spark, data_dir), [*_MODEL_KEYS, "month_start"]
    )
    return backtest(curves_df, _MODEL_KEYS, "month_start")


def model_head_to_head(
    spark: SparkSession, data_dir: str, threshold: float = REPAIR_THRESHOLD
) -> DataFrame:
    """Return disagreement counts and costs for each pair of models, using only the checks that both scored."""
    return head_to_head(
        read_labelled_scores(spark, data_dir), meets_threshold(threshold)
    )


def _with_metrics(outcomes_df: DataFrame, roc_points_df: DataFrame) -> DataFrame:
    metric_exprs = aliased_exprs(
        accuracy=ACCURACY,
        **{f"pos_{name}": expr for name, expr in class_measures().items()},
    )
    return outcomes_df.select("*", *metric_exprs).join(
        area_under(roc_points_df, _MODEL_KEYS).select(*_MODEL_KEYS, "roc_auc"),
        _MODEL_KEYS,
    )
