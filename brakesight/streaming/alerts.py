"""Repair alerts that remain correct when scores arrive out of order.

A late score can fall anywhere in a truck's history, so the streaming state holds the scores, keyed by model, truck and
day. This spreads a high-volume truck across keys, and a batch updates only the days it has scores for. Whether a day's
first score is an alert depends on the previous day, so the daily aggregates are merged at read time.
"""

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.costs import REPAIR_THRESHOLD, meets_threshold
from brakesight.functions.sql_text import aliased_exprs, over
from brakesight.streaming.runner import get_latest_records

DAILY_ALERTS_TABLE = "alert_days"
TRUCK_DAY_KEYS = ["model_name", "truck_id", "day"]


def aggregate_daily_crossings(scores_df: DataFrame, threshold: float) -> DataFrame:
    """Return the ``last_score`` and the intraday upward threshold crossings (``rises``) per model, truck and day."""
    # collect_set deduplicates redelivered scores.
    grouped = scores_df.select("*", *aliased_exprs(day="date(scored_at)")).groupBy(
        *TRUCK_DAY_KEYS
    )
    daily_scores_df = grouped.agg(
        *aliased_exprs(
            scores="sort_array(collect_set(struct(scored_at, score_id, score)))"
        )
    )
    transitions_expr = """transform(scores, (entry, at) -> named_struct(
        'score_id', entry.score_id, 'score', entry.score, 'previous_score', get(scores, at - 1).score))"""
    is_crossing = f"{meets_threshold(threshold, 'step.score')} AND {meets_threshold(threshold, 'step.previous_score')} IS NOT TRUE"
    summary_exprs = aliased_exprs(
        last_score="element_at(scores, -1).score",
        rises=f"filter({transitions_expr}, step -> {is_crossing})",
    )
    return daily_scores_df.select(*TRUCK_DAY_KEYS, *summary_exprs)


def merge_daily_alerts(daily_df: DataFrame, threshold: float) -> DataFrame:
    """Build alerts from the latest :func:`aggregate_daily_crossings` rows. Windows hold at most one row per day."""
    lagged_df = daily_df.select(
        "*",
        *aliased_exprs(
            score_before=f"lag(last_score) {over(TRUCK_DAY_KEYS[:2], ['day'])}"
        ),
    )
    crossings_df = lagged_df.selectExpr(
        "model_name", "truck_id", "score_before", "inline(rises)"
    ).selectExpr(
        "score_id",
        "model_name",
        "truck_id",
        "score",
        "coalesce(previous_score, score_before) AS previous_score",
    )
    return crossings_df.filter(
        f"{meets_threshold(threshold, 'previous_score')} IS NOT TRUE"
    )


def read_current_alerts(
    spark: SparkSession, output_dir: str, threshold: float = REPAIR_THRESHOLD
) -> DataFrame:
    """Read the alerts as of the latest batch. The stream may still be running."""
    return merge_daily_alerts(
        get_latest_records(
            spark.read.parquet(f"{output_dir}/{DAILY_ALERTS_TABLE}"), TRUCK_DAY_KEYS
        ),
        threshold,
    )
